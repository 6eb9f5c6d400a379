"""Shard file format for Simple-8b encoded token ids. All values are little-endian 64-bit integers:

    words           the encoded token ids of all documents, concatenated
    block offsets   the word offset of each block, followed by the total word count
    doc ids         in ascending order; null ids come first and are stored as 0
    doc offsets     the token offset of each document, followed by the total token count
    footer          the counts of words, blocks, documents and null doc ids, followed by ``MAGIC``

The writer and reader keep only the index and a slice of the token ids in memory, never the whole file.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lintel.llm.batches import offsets
from lintel.llm.simple8b import BLOCK_IDS, decode, encode

MAGIC = b"LNTLS8B1"
_FOOTER_BYTES = 4 * 8 + len(MAGIC)


class ShardWriter:
    """Appends documents, in order, to an open shard file."""

    def __init__(self, sink: pa.NativeFile):
        self._sink = sink
        self._open_block = np.empty(0, np.uint32)
        self._doc_ids = []
        self._lengths = []
        self._block_words = []

    def append(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their concatenated ``token_ids`` and per-document ``lengths``."""
        # Copy the doc ids, since a view would keep the whole batch's texts in memory.
        self._doc_ids.append(pa.array(doc_ids.to_pylist(), pa.int64()))
        self._lengths.append(lengths)
        token_ids = np.concatenate([self._open_block, token_ids])
        full_blocks, self._open_block = np.split(
            token_ids, [len(token_ids) // BLOCK_IDS * BLOCK_IDS]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> tuple[int, int]:
        """Flush the last block, write the index and footer, and return the document and token counts."""
        self._write_blocks(self._open_block)
        doc_ids = pa.concat_arrays(self._doc_ids)
        block_offsets = offsets(np.concatenate(self._block_words))
        doc_offsets = offsets(np.concatenate(self._lengths))
        footer = [
            block_offsets[-1],
            len(block_offsets) - 1,
            len(doc_ids),
            doc_ids.null_count,
        ]
        index = np.concatenate(
            [block_offsets, doc_ids.fill_null(0).to_numpy(), doc_offsets, footer]
        )
        self._sink.write(index.astype("<i8").tobytes() + MAGIC)
        return len(doc_ids), int(doc_offsets[-1])

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        words, words_per_block = encode(token_ids)
        self._sink.write(words.astype("<u8", copy=False).tobytes())
        self._block_words.append(words_per_block)


class ShardReader:
    """Random-access shard reader. Document ``n`` has id ``doc_ids[n]`` and starts at token ``doc_offsets[n]``."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer = source.read_at(_FOOTER_BYTES, max(0, source.size() - _FOOTER_BYTES))
        if not footer.endswith(MAGIC):
            raise ValueError("The file is not a token shard, or its end is missing.")
        n_words, n_blocks, n_docs, n_null_ids = np.frombuffer(footer, "<i8", 4).tolist()
        index = self._numbers(n_words, n_words + n_blocks + 2 * n_docs + 2, "<i8")
        self._block_offsets, doc_ids, self.doc_offsets = np.split(
            index, [n_blocks + 1, n_blocks + 1 + n_docs]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        start_block = start // BLOCK_IDS
        stop_block = -(-stop // BLOCK_IDS)
        words = self._numbers(
            self._block_offsets[start_block], self._block_offsets[stop_block], "<u8"
        )
        return decode(words)[
            start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS
        ]

    def _numbers(self, start: int, stop: int, dtype: str) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(8 * int(stop - start), 8 * int(start)), dtype
        )
