"""Helpers for splitting Arrow batches by size and computing offsets of contiguous items."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc

from lintel.operators.group_batches import Batches

# Intermediate arrays use tens of bytes per byte of text, and a Python worker retains much of its peak memory.
_TEXT_BATCH_BYTES = 1 << 20

# Spark's default limit allows text batches of tens of megabytes, held in memory by both the executor and its worker.
SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_TEXT_BATCH_BYTES)
}


def split_text_batches(batches: Batches) -> Batches:
    """Split batches at row boundaries into slices with about a megabyte of ``text`` each."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _TEXT_BATCH_BYTES
        ):
            yield batch[start:end]


def split_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split items into contiguous index ranges. A range may exceed ``target_size`` by less than its last item."""
    range_ids = offsets(sizes)[:-1] // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(range_ids, prepend=-1)).tolist(), len(sizes)]
    )


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def places(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group. ``group_ids`` must be sorted in ascending order."""
    return np.arange(len(group_ids)) - offsets(np.bincount(group_ids))[group_ids]
