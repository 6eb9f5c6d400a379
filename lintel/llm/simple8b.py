"""Simple-8b integer encoding (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a 64-bit word are a selector that gives the number of ids in the 60-bit payload, packed from the
least significant bit. Selector 0 marks an escape word, which holds only bits 60 to 63 of the preceding id. No word
spans two blocks of ``BLOCK_IDS`` ids, so decoding can start at any block.
"""

from __future__ import annotations

import numpy as np

from lintel.llm.batches import offsets

BLOCK_IDS = 1024

# Ids per word and bits per id, indexed by selector.
SELECTOR_COUNTS = (0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
SELECTOR_BIT_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
ESCAPE, SINGLE = 0, 15

_PAYLOAD_BITS = 60
_PAYLOAD_MASK = (1 << _PAYLOAD_BITS) - 1
_TOO_WIDE = 255


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned ids of up to 64 bits, returning the packed words and the word count of each block."""
    ids = ids.astype(np.uint64)
    best_selectors = _densest_selectors(ids)
    starts = _word_starts(np.take(np.array(SELECTOR_COUNTS, np.uint8), best_selectors))
    selectors = best_selectors[starts]

    words = np.empty(len(starts), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_idx = np.flatnonzero(selectors == selector)
        start_idx = starts[word_idx]
        packed = ids[start_idx] & _PAYLOAD_MASK | selector << _PAYLOAD_BITS
        for slot in range(1, SELECTOR_COUNTS[selector]):
            packed |= ids[slot:][start_idx] << slot * SELECTOR_BIT_WIDTHS[selector]
        words[word_idx] = packed

    overflow_idx = np.flatnonzero(ids > _PAYLOAD_MASK)
    words = np.insert(
        words,
        np.searchsorted(starts, overflow_idx) + 1,
        ids[overflow_idx] >> _PAYLOAD_BITS,
    )
    return words, np.bincount(np.concatenate([starts, overflow_idx]) // BLOCK_IDS)


def decode(words: np.ndarray) -> np.ndarray:
    """Decode one or more complete blocks into ids. All words with the same selector are unpacked together."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = offsets(np.take(SELECTOR_COUNTS, selectors))
    ids = np.empty(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_idx = np.flatnonzero(selectors == selector)
        start_idx = starts[word_idx]
        packed = words[word_idx]
        bit_width = SELECTOR_BIT_WIDTHS[selector]
        for slot in range(SELECTOR_COUNTS[selector]):
            ids[slot:][start_idx] = packed >> slot * bit_width & (1 << bit_width) - 1
    escape_idx = np.flatnonzero(selectors == ESCAPE)
    ids[starts[escape_idx] - 1] |= words[escape_idx] << _PAYLOAD_BITS
    return ids


def _densest_selectors(ids: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most ids without crossing a block boundary."""
    bit_widths = np.frexp(ids.astype(np.float64))[1].astype(np.uint8)
    blocks = np.pad(
        bit_widths, (0, -len(ids) % BLOCK_IDS), constant_values=_TOO_WIDE
    ).reshape(-1, BLOCK_IDS)
    max_widths = np.pad(
        blocks, ((0, 0), (0, max(SELECTOR_COUNTS))), constant_values=_TOO_WIDE
    )
    selectors = np.full(blocks.shape, SINGLE, np.uint8)
    for selector in range(SINGLE - 1, ESCAPE, -1):
        extra_slots = SELECTOR_COUNTS[selector] - SELECTOR_COUNTS[selector + 1]
        max_widths = np.maximum(
            max_widths[:, :-extra_slots], max_widths[:, extra_slots:]
        )
        selectors -= max_widths[:, :BLOCK_IDS] <= SELECTOR_BIT_WIDTHS[selector]
    return selectors.ravel()[: len(ids)]


def _word_starts(counts: np.ndarray) -> np.ndarray:
    """Return the start index of each word, scanning all blocks at once.

    ``counts`` holds the number of ids that a word starting at each position would pack.
    """
    is_start = np.zeros(len(counts) + 1, bool)
    is_start[-1] = True
    cursors = np.arange(0, len(counts), BLOCK_IDS)
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + counts[cursors]
        cursors = cursors[~is_start[cursors]]
    return np.flatnonzero(is_start[:-1])
