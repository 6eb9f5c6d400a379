"""Connected components of a graph that is partitioned into blocks, with no edges between blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, lit, struct, xxhash64

from lintel.operators.group_batches import map_whole_groups
from lintel.operators.joins import join_on
from lintel.operators.skew import Groups
from lintel.sources.scratch import stage


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return each ``node`` in the edges (``block``, ``a``, ``b``) with its ``component``, identified by a member node.

    A normal-sized block is solved within one task. A hot block is first contracted across the cluster until it is
    small enough, which takes a number of iterations logarithmic in its size, regardless of the graph's diameter.
    """
    edges = stage(edges.select("block", "a", "b"))
    node_type = dict(edges.dtypes)["a"]
    schema = f"node {node_type}, component {node_type}"
    return Groups.measure(edges, ["block"]).route(
        edges,
        ordinary=lambda df: map_whole_groups(
            df, ["block"], [], _solve_in_memory, schema
        ),
        hot=lambda df: _solve_by_contraction(df, seed),
    )


def _solve_by_contraction(edges: DataFrame, seed: int) -> DataFrame:
    """Merge each node into the lowest-hash node among itself and its neighbours, then solve the contracted graph.

    This is randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    endpoints = explode(array("a", "b"))
    candidates = edges.withColumn("node", endpoints).withColumn("choice", endpoints)
    min_hash_node = F.min(struct(xxhash64(lit(seed), "choice"), "choice"))["choice"]
    leaders = stage(candidates.groupBy("node").agg(min_hash_node.alias("leader")))

    for endpoint in ("a", "b"):
        edges = join_on(edges, leaders.toDF(endpoint, f"{endpoint}_leader"), [endpoint])
    cut_edges = edges.filter("a_leader <> b_leader")
    contracted = cut_edges.selectExpr(
        "block", "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
    )
    components = connected_components(contracted.distinct(), seed + 1).toDF(
        "leader", "component"
    )
    labelled = join_on(leaders, components, ["leader"], "left")
    return stage(
        labelled.select("node", coalesce("component", "leader").alias("component"))
    )


def component_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, given zero-based nodes and edges from ``src`` to ``dst``.

    Repeatedly unions the roots of each edge's endpoints, then applies path compression.
    """
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _solve_in_memory(edges: pa.Table, _: np.ndarray) -> pa.Table:
    endpoints = (
        pa.chunked_array([*edges["a"].chunks, *edges["b"].chunks])
        .combine_chunks()
        .dictionary_encode()
    )
    root = component_roots(
        *np.split(endpoints.indices.to_numpy(), 2), len(endpoints.dictionary)
    )
    return pa.table(
        {"node": endpoints.dictionary, "component": endpoints.dictionary.take(root)}
    )
