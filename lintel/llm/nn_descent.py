"""Build a k-NN graph with NN-descent (Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction
for generic similarity measures", 2011).

A neighbour of a neighbour is likely to be a neighbour. Each iteration joins the edges to their endpoint vectors, groups
them by pivot node (``middle``) and compares that node's neighbours pairwise. Group size is bounded by the degree, so
the cost per node is independent of graph size, and no task or broadcast holds all vectors.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    col,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    size,
    struct,
    try_divide,
    xxhash64,
)

from lintel.llm.batches import offsets
from lintel.llm.shortlists import (
    OFFER_SCHEMA,
    merge_candidates,
    build_candidate_table,
    shortlist_cutoff,
    unpack_vectors,
)
from lintel.operators.group_batches import map_whole_groups
from lintel.sources.scratch import coalesce_small_output, stage

# Number of random groups each node is assigned to at initialization, and their approximate size.
_FIRST_GROUPS, _FIRST_GROUP_SIZE = 4, 512
# A node belongs to dozens of neighbourhoods, so a few top candidates from each are enough to fill its shortlist.
_OFFERS_PER_NEIGHBOURHOOD = 4


def build_initial_graph(nodes: DataFrame, degree: int) -> DataFrame:
    """Initialize each node with the top ``degree`` of about 2,000 random candidates. ``nodes`` must be materialized."""
    num_groups = nodes.count() // _FIRST_GROUP_SIZE + 1
    seeds = range(min(_FIRST_GROUPS, num_groups))
    group_ids = [
        pmod(xxhash64("node", lit(seed)), lit(num_groups)) + seed * num_groups
        for seed in seeds
    ]
    initial_state = {"fresh": lit(True), "to_beat": lit(float("-inf"))}
    members = nodes.withColumn("middle", explode(array(*group_ids))).withColumns(
        initial_state
    )
    return stage(
        coalesce_small_output(
            merge_candidates(nodes, _local_join(members, degree), degree)
        )
    )


def run_nn_descent(graph: DataFrame, degree: int, tolerance: float) -> DataFrame:
    """Refine each node's ``degree`` neighbours until the fraction replaced in an iteration is at most ``tolerance``."""
    while _compute_update_rate(graph) > tolerance:
        endpoints = graph.select(
            "node", "vector", shortlist_cutoff(degree).alias("to_beat")
        )
        members = _build_neighbourhoods(graph, degree).join(endpoints, "node")
        graph = stage(
            coalesce_small_output(
                merge_candidates(
                    graph, _local_join(members, _OFFERS_PER_NEIGHBOURHOOD), degree
                )
            )
        )
    return graph


def get_top_incoming_edges(graph: DataFrame, degree: int) -> DataFrame:
    """Return the top ``degree`` incoming edges of each ``neighbour``. Edges to hubs are pruned before the shuffle."""
    entries = inline(arrays_zip("neighbours", "scores", "fresh")).alias(
        "neighbour", "score", "fresh"
    )
    rank = row_number().over(
        Window.partitionBy("neighbour").orderBy(desc("score"), "node")
    )
    return (
        graph.select("node", entries)
        .withColumn("rank", rank)
        .filter(col("rank") <= degree)
    )


def _compute_update_rate(graph: DataFrame) -> float:
    num_updates = size(array_remove("fresh", False))
    return (
        graph.agg(try_divide(F.sum(num_updates), F.sum(size("fresh")))).first()[0]
        or 0.0
    )


def _build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """Return one row per ``node`` and adjacent pivot (``middle``), treating edges as undirected."""
    orientations = (("node", "neighbour"), ("neighbour", "node"))
    bidirectional = array(
        *(
            struct(col(src).alias("node"), col(dst).alias("middle"))
            for src, dst in orientations
        )
    )
    edges = get_top_incoming_edges(graph, degree).select(inline(bidirectional), "fresh")
    return (
        edges.repartition("node")
        .groupBy("node", "middle")
        .agg(F.max("fresh").alias("fresh"))
    )


def _local_join(members: DataFrame, offers: int) -> DataFrame:
    return map_whole_groups(
        members, ["middle"], ["node"], partial(_compare_members, offers), OFFER_SCHEMA
    )


def _compare_members(offers: int, members: pa.Table, group: np.ndarray) -> pa.Table:
    """Return each member's top candidates within its group. Pairs of old members are skipped as already compared."""
    nodes = members["node"].to_numpy()
    cutoffs = members["to_beat"].to_numpy()
    is_old = ~members["fresh"].to_numpy()
    norms, directions = unpack_vectors(members["vector"].combine_chunks())
    candidates = []
    for start, end in pairwise(offsets(np.bincount(group)).tolist()):
        group_slice = slice(start, end)
        scores = (
            directions[group_slice]
            @ directions[group_slice].T
            * np.outer(norms[group_slice], norms[group_slice])
        )
        scores[np.outer(is_old[group_slice], is_old[group_slice])] = -np.inf
        np.fill_diagonal(scores, -np.inf)
        top_idx = np.argpartition(scores, max(0, len(scores) - offers))[:, -offers:]
        scores = np.take_along_axis(scores, top_idx, axis=1)
        row_idx, col_idx = np.nonzero(scores > cutoffs[group_slice, None])
        candidates.append(
            (
                start + row_idx,
                nodes[start + top_idx[row_idx, col_idx]],
                scores[row_idx, col_idx],
            )
        )
    return build_candidate_table(nodes, *map(np.concatenate, zip(*candidates)))
