"""Shared utilities for building and searching a neighbour graph: packed vectors and top-k candidate lists.

A shortlist is a row with a ``node``, its packed ``vector``, its ``neighbours`` in descending score order, their
``scores``, and ``fresh`` flags for those added in the last step. A candidate row (``OFFER_SCHEMA``) has only ``node``,
``neighbours`` and ``scores``. A packed vector stores its norm as a double and its unit vector in half precision, which
halves the shuffle size of each step; results are always rescored against the original vectors.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, get, isnull, lit

from lintel.llm.batches import offsets, places
from lintel.operators.group_batches import Batches, map_batches, map_whole_groups
from lintel.sources.scratch import coalesce_small_output

OFFER_SCHEMA = "node long, neighbours array<long>, scores array<double>"
SHORTLIST_SCHEMA = f"{OFFER_SCHEMA}, fresh array<boolean>, vector binary"


def pack_node_vectors(rows: DataFrame, dimensions: int) -> DataFrame:
    """Deduplicate by ``node`` and pack each ``embedding`` into a ``vector``, truncated or padded to ``dimensions``."""
    deduplicated = coalesce_small_output(
        rows.select("node", "embedding").dropDuplicates(["node"])
    )
    return map_batches(
        deduplicated, partial(_pack_vectors, dimensions), "node long, vector binary"
    )


def as_matrix(embeddings: pa.ListArray, dimensions: int) -> np.ndarray:
    """Return a float64 matrix with one row per embedding, truncated or zero-padded to ``dimensions``."""
    row_idx = np.repeat(np.arange(len(embeddings)), embeddings.value_lengths())
    col_idx = places(row_idx)
    values = embeddings.flatten().to_numpy()
    dense = np.zeros((len(embeddings), dimensions))
    in_bounds = col_idx < dimensions
    dense[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return dense


def unpack_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the norms and unit vectors of one or more packed vectors."""
    width = len(vectors[0].as_py())
    packed = vectors.cast(pa.binary(width))
    records = np.frombuffer(
        packed.buffers()[1],
        _packed_dtype((width - 8) // 2),
        len(packed),
        packed.offset * width,
    )
    return records["length"], records["direction"].astype(np.float32)


def max_rounding_error(dimensions: int) -> float:
    """Return the error bound for the dot product of two packed unit vectors, accumulated in single precision."""
    return 2.0**-10 + dimensions * 2.0**-21


def shortlist_cutoff(width: int) -> Column:
    """Return the score of the last entry in a full shortlist, or negative infinity if it is not full."""
    return coalesce(get("scores", width - 1), lit(float("-inf")))


def build_candidate_table(
    nodes: np.ndarray, node_idx: np.ndarray, neighbours: np.ndarray, scores: np.ndarray
) -> pa.Table:
    """Build one candidate row per node that has entries.

    ``node_idx`` holds each entry's index into ``nodes`` and must be sorted in ascending order.
    """
    counts = np.bincount(node_idx, minlength=len(nodes))
    list_columns = (
        pa.ListArray.from_arrays(offsets(counts[counts > 0]), values)
        for values in (neighbours, scores)
    )
    return pa.table(
        [nodes[counts > 0], *list_columns], ["node", "neighbours", "scores"]
    )


def merge_candidates(
    shortlists: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Merge ``candidates`` into ``shortlists``, keeping the top ``width`` distinct neighbours per node.

    New entries are flagged as ``fresh``. Shortlists that are still empty need only ``node`` and ``vector``.
    """
    rows = shortlists.drop("fresh").unionByName(candidates, allowMissingColumns=True)
    return map_whole_groups(
        rows,
        ["node"],
        [isnull("vector")],
        partial(_select_top_entries, width),
        SHORTLIST_SCHEMA,
    )


def _select_top_entries(width: int, rows: pa.Table, group: np.ndarray) -> pa.Table:
    """Deduplicate each group's neighbours and keep the top ``width`` by score.

    The shortlist is the first row of its group, so a candidate that is already on it is not flagged as ``fresh``.
    """
    neighbour_lists = rows["neighbours"].combine_chunks()
    is_shortlist = rows["vector"].is_valid().to_numpy()
    row_idx = np.repeat(
        np.arange(len(rows)), neighbour_lists.value_lengths().fill_null(0)
    )
    neighbours = neighbour_lists.flatten()
    scores = rows["scores"].combine_chunks().flatten().to_numpy()

    pair_keys = group[row_idx] << 32 | neighbours.dictionary_encode().indices.to_numpy()
    neighbours = neighbours.to_numpy()
    top_idx = np.unique(pair_keys, return_index=True)[1]
    top_idx = top_idx[np.argsort(neighbours[top_idx])]
    top_idx = top_idx[np.lexsort((-scores[top_idx], group[row_idx[top_idx]]))]
    top_idx = top_idx[places(group[row_idx[top_idx]]) < width]

    nodes = rows.select(["node", "vector"]).filter(is_shortlist)
    list_offsets = offsets(np.bincount(group[row_idx[top_idx]], minlength=len(nodes)))
    entries = {
        "neighbours": neighbours[top_idx],
        "scores": scores[top_idx],
        "fresh": ~is_shortlist[row_idx[top_idx]],
    }
    columns = {
        name: pa.ListArray.from_arrays(list_offsets, values)
        for name, values in entries.items()
    }
    return pa.table({"node": nodes["node"], **columns, "vector": nodes["vector"]})


def _pack_vectors(dimensions: int, batches: Batches) -> Batches:
    for batch in batches:
        dense = as_matrix(batch["embedding"], dimensions)
        records = np.empty(len(batch), _packed_dtype(dimensions))
        records["length"] = np.hypot.reduce(dense, axis=1, initial=0)
        records["direction"] = (
            dense / np.where(records["length"] > 0, records["length"], 1)[:, None]
        )
        packed = pa.Array.from_buffers(
            pa.binary(records.itemsize),
            len(batch),
            [None, pa.py_buffer(records.tobytes())],
        )
        yield pa.record_batch(
            {"node": batch["node"], "vector": packed.cast(pa.binary())}
        )


def _packed_dtype(dimensions: int) -> np.dtype:
    return np.dtype([("length", "<f8"), ("direction", "<f2", (dimensions,))])
