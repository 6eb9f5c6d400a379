"""Encode full texts as token ids with the ``tokenizers`` library, caching the ids of each distinct word."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from lintel.llm.batches import split_ranges_by_size, offsets

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_CACHE_BYTES = 16 << 20
_BYTES_PER_CALL = 4 << 10


class TextEncoder:
    """A caching encoder that produces exactly the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across certain split points ("seams"): before a space followed by a visible
    character, and before a newline, full stop or comma that follows a letter. Texts are split at these points, and the
    ids of each piece are cached. Any other tokenizer falls back to encoding the full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        added = self._tokenizer.get_added_tokens_decoder()
        # A byte-level vocabulary represents each byte as one character; added tokens are plain text.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added)] = [
            len(token.content.encode()) for token in added.values()
        ]
        self._starts_word = np.arange(256) > 0x20
        self._starts_word[
            [
                *_MULTIBYTE_SPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added.values()),
            ]
        ] = False

        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._has_seams = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and vocabulary.keys() >= set(pre_tokenizer.alphabet())
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added.values()
            )
            and not self._seams(
                *_as_bytes(
                    pa.array([token.content for token in added.values()], pa.string())
                )
            ).any()
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the token count of each. Texts must be non-null."""
        if not self._has_seams:
            id_lists = [self._ask([text]) for text in texts.to_pylist()]
            return np.fromiter(chain.from_iterable(id_lists), np.uint32), np.fromiter(
                map(len, id_lists), np.int64
            )
        data, byte_offsets = _as_bytes(texts)
        is_split_point = self._seams(data, byte_offsets)
        is_split_point[byte_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        pieces = _as_texts(data, split_points).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return ids.values.to_numpy(), np.diff(
            ids.offsets.to_numpy()[np.searchsorted(split_points, byte_offsets)]
        )

    def _seams(self, data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes preceded by a split point. A text's last byte has no lookahead and is excluded."""
        prev_byte = data[:-2]
        curr_byte = data[1:-1]
        next_byte = data[2:]
        follows_letter = (prev_byte | 0x20) - ord("a") < 26
        ends_word = follows_letter & ((curr_byte == ord(".")) | (curr_byte == ord(",")))
        ends_line = (curr_byte == ord("\n")) & (prev_byte > 0x20) & (prev_byte < 0x7F)
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[1:-2] = (
            (curr_byte == 0x20) & self._starts_word[next_byte] | ends_word | ends_line
        )
        is_split_point[byte_offsets - 1] = False
        return is_split_point

    def _ids_of(self, unique_pieces: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each piece, encoding and caching any cache misses.

        Cached pieces are looked up in ``unique_pieces``, so only the latter needs a hash table.
        """
        if self._pieces.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        match_idx = pc.index_in(self._pieces, unique_pieces)
        cache_idx = np.full(len(unique_pieces), -1)
        cache_idx[match_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            match_idx.is_valid()
        ).to_numpy()
        if len(misses := unique_pieces.filter(cache_idx < 0)):
            cache_idx[cache_idx < 0] = len(self._pieces) + np.arange(len(misses))
            self._pieces = pa.concat_arrays([self._pieces, misses])
            self._ids = pa.concat_arrays([self._ids, self._encode_pieces(misses)])
        return self._ids.take(cache_idx)

    def _encode_pieces(self, pieces: pa.Array) -> pa.LargeListArray:
        """Encode pieces in larger chunks, because the tokenizer is slow on very short inputs.

        Pieces that meet at a split point are concatenated, and the resulting ids are split again by byte length.
        """
        data, byte_offsets = _as_bytes(pieces)
        chunk_offsets = byte_offsets[~self._seams(data, byte_offsets)[byte_offsets]]
        chunks = _as_texts(data, chunk_offsets)
        ranges = split_ranges_by_size(np.diff(chunk_offsets), _BYTES_PER_CALL)
        id_lists = (self._ask(chunks[start:end].to_pylist()) for start, end in ranges)
        ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(offsets(self._token_bytes[ids]), byte_offsets), ids
        )

    def _ask(self, texts: list[str]) -> list[int]:
        """Tokenize each text independently and return the concatenated ids."""
        return self._tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )[0].ids

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )


def _as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the byte offsets that delimit them."""
    texts = texts.cast(pa.large_string())
    _, byte_offsets, data = texts.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data, np.uint8)[byte_offsets[0] : byte_offsets[-1]],
        byte_offsets - byte_offsets[0],
    )


def _as_texts(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(byte_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(data)
    )
