"""Build graph edges that keep each cluster of near-duplicate vectors connected.

Vectors share an LSH bucket (``cell``) if they have similar norms and lie on the same side of some random hyperplanes.
Each bucket is linked by a tree over the digits of its node ids, which limits node degree and the rows per task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, lit, pmod

from lintel.llm.shortlists import unpack_vectors
from lintel.operators.group_batches import Batches, map_batches
from lintel.sources.scratch import coalesce_small_output, stage

# Use several LSH grids so that a cluster split by one grid stays connected through the others.
_GRIDS, _PLANES, _CELLS_PER_OCTAVE = 3, 40, 16
_BRANCHING_FACTOR = 32


def build_near_duplicate_edges(nodes: DataFrame, degree: int) -> DataFrame:
    """Return bidirectional (``at``, ``node``) edges. None are needed unless a bucket has over ``degree`` nodes."""
    members = stage(
        coalesce_small_output(
            map_batches(nodes, _assign_lsh_buckets, "cell long, node long")
        )
    )
    max_bucket_size = (
        members.groupBy("cell").count().agg(F.max("count")).first()[0] or 0
    )
    edges = members.select(col("node").alias("at"), "node").limit(0)
    num_levels = (
        math.ceil(math.log(max_bucket_size, _BRANCHING_FACTOR))
        if max_bucket_size > degree
        else 0
    )
    for level in reversed(range(num_levels)):
        branches = members.groupBy(
            "cell", pmod("node", lit(_BRANCHING_FACTOR**level)).alias("branch")
        )
        branches = branches.agg(
            F.min("node").alias("at"), collect_list("node").alias("nodes")
        )
        edges = edges.union(branches.select("at", explode("nodes")))
        members = branches.select("cell", col("at").alias("node"))
    return edges.union(edges.select("node", "at")).filter("at <> node")


def _assign_lsh_buckets(batches: Batches) -> Batches:
    for batch in batches:
        norms, directions = unpack_vectors(batch["vector"])
        for grid in range(_GRIDS):
            hyperplanes = np.random.default_rng(grid).normal(
                size=(directions.shape[1], _PLANES)
            )
            signatures = (directions @ hyperplanes > 0) @ (1 << np.arange(_PLANES))
            norm_bins = np.floor(
                np.log2(norms) * _CELLS_PER_OCTAVE + (grid + 0.5) / _GRIDS
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "cell": (norm_bins * _GRIDS + grid) << _PLANES | signatures,
                    "node": batch["node"],
                }
            )
