"""Approximate nearest neighbours by inner product, using beam search over an NN-descent graph.

The graph is a table that all queries traverse together. Each iteration joins the search frontier to the adjacency
lists, which include the destination vectors, and each query keeps its best candidates. The table is bucketed, so only
the queries are shuffled. A vector with a large norm can be a neighbour of every node; such hubs are salted.

Traversal uses quantized vectors, so nodes are ranked by an upper bound on their true score. Every discovered node whose
bound could place it in the top k is expanded and rescored exactly, with no limit on the number of such nodes.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from lintel.llm.corpus import read_table
from lintel.llm.joins import skew_aware_lookup
from lintel.llm.near_copies import build_near_duplicate_edges
from lintel.llm.nn_descent import (
    run_nn_descent,
    build_initial_graph,
    get_top_incoming_edges,
)
from lintel.llm.recall import measure_recall
from lintel.llm.shortlists import (
    OFFER_SCHEMA,
    merge_candidates,
    build_candidate_table,
    pack_node_vectors,
    max_rounding_error,
    shortlist_cutoff,
    unpack_vectors,
)
from lintel.operators.group_batches import Batches, map_batches
from lintel.operators.joins import join_on
from lintel.session import session_settings
from lintel.sources.scratch import (
    coalesce_small_output,
    create_scratch_folder,
    scratch_scope,
    stage,
)
from lintel.sources.tables import Table

log = logging.getLogger(__name__)

# Each step is materialized, so its shuffle files can be deleted immediately. Small batches bound Python worker memory.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
}
# Queries that are not in the index start from a few entry points drawn from a fixed random pool.
_ENTRY_POOL, _ENTRIES = 1024, 16
# A search converges when its top results are unchanged and at most this fraction of its beam is unexplored.
_UNEXPLORED = 0.1


@dataclass(frozen=True)
class NeighbourIndex:
    """A persisted graph index over vectors (``vec_id``, ``embedding``). Identical vectors share a node, keyed by hash.

    Rows with a null id, and vectors that are null, zero or have a null or non-finite component, are excluded from both
    the index and the queries. Shorter vectors are treated as zero-padded. Other columns are ignored.
    """

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls, vectors: DataFrame, path: str, degree: int = 40, tolerance: float = 0.2
    ) -> NeighbourIndex:
        """Build an index of ``vectors`` under ``path``. See ``run_nn_descent`` for ``degree`` and ``tolerance``."""
        spark = vectors.sparkSession
        _filter_valid_vectors(vectors).write.parquet(f"{path}/members")
        index = cls(spark, path)
        with session_settings(spark, _STEP_SETTINGS), scratch_scope():
            nodes = stage(pack_node_vectors(index._members, index._dimensions()))
            initial_graph = build_initial_graph(nodes, degree)
            index._graph.replace(
                _build_search_edges(
                    initial_graph,
                    run_nn_descent(initial_graph, degree, tolerance),
                    nodes,
                    degree,
                )
            )
        return index

    def search(self, queries: DataFrame, k: int = 20, beam: int = 256) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query, excluding rows with the query's own id.

        Returns ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``, the double-precision inner product of the
        original vectors. Ties are broken by the smaller id, and duplicate rows count once. Each query keeps its top
        ``beam`` nodes, plus any within quantization error of its ``k``-th best; a wider beam improves recall at a
        higher cost. The result is empty if the index or the query table is empty.
        """
        valid_queries = stage(_filter_valid_vectors(queries))
        embeddings = valid_queries.drop("vec_id").dropDuplicates(["node"])
        with session_settings(self.spark, _STEP_SETTINGS):
            shortlists = self._walk(
                stage(pack_node_vectors(valid_queries, self._dimensions())),
                k + 1,
                max(beam, 3 * k),
            )
            top_candidates = shortlists.select(
                "node", explode(F.slice("neighbours", 1, k + 1)).alias("found")
            )
            exact_scores = self._rescored(
                top_candidates.join(embeddings, "node"), k + 1
            )
            candidates = self._contenders(
                shortlists,
                exact_scores.groupBy("node").agg(F.min("score").alias("to_beat")),
            )
        nearest = self._rescored(candidates.join(embeddings, "node"), k + 1)

        results = join_on(
            valid_queries.select("node", col("vec_id").alias("query_id")).distinct(),
            nearest,
            ["node"],
        )
        ranked = _best(results.filter("vec_id <> query_id"), "query_id", k)
        return ranked.select("query_id", "rank", "vec_id", "score")

    def search_to_recall(
        self, queries: DataFrame, k: int = 20, target: float = 0.95, beam: int = 256
    ) -> DataFrame:
        """Return ``search`` results with their measured ``recall``, doubling ``beam`` until recall reaches ``target``.

        The required beam width depends on the number and distribution of the vectors, so no fixed value suits every
        table. If a wider beam does not improve recall, the graph needs a higher degree; a warning is logged and the
        best result so far is returned.
        """
        valid_queries = _filter_valid_vectors(queries)
        best_results = None
        best_recall = -1.0
        while best_recall < target:
            results = stage(coalesce_small_output(self.search(queries, k, beam)))
            if (
                recall := measure_recall(results, valid_queries, self._members, k)
            ) <= best_recall:
                log.warning(
                    "Recall stays at %.3f, below %.3f; build the index with a higher degree",
                    best_recall,
                    target,
                )
                break
            best_results = results
            best_recall = recall
            beam = 2 * max(beam, 3 * k)
        return best_results.withColumn("recall", lit(best_recall))

    @property
    def _members(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/members")

    @property
    def _graph(self) -> Table:
        return Table(self.spark, f"{self.path}/links", bucket_by="at")

    def _dimensions(self) -> int:
        return self._members.agg(F.max("dimensions")).first()[0] or 1

    def _walk(self, queries: DataFrame, k: int, beam: int) -> DataFrame:
        """Run beam search and return the final shortlist for each distinct query vector."""
        adjacency = self._graph.read()
        entry_pool = [
            row.at
            for row in adjacency.select("at").orderBy("at").limit(_ENTRY_POOL).collect()
        ]
        slice_start = (
            pmod("node", lit(max(1, len(entry_pool) - _ENTRIES + 1))).cast("int") + 1
        )
        entry_points = F.slice(
            from_json(lit(str(entry_pool)), "array<long>"), slice_start, _ENTRIES
        )
        start_nodes = when(isnull("at"), entry_points).otherwise(array("at"))
        joined_queries = stage(
            coalesce_small_output(
                queries.join(adjacency.select("at"), col("node") == col("at"), "left")
            )
        )
        frontier = joined_queries.select(
            "node",
            "vector",
            lit(float("-inf")).alias("to_beat"),
            explode(start_nodes).alias("at"),
        )

        unexplored = F.filter("neighbours", lambda _, i: col("fresh")[i])
        top_k_changed = array_contains(F.slice("fresh", 1, k), True)
        is_active = top_k_changed | (
            size(unexplored) > _UNEXPLORED * size("neighbours")
        )
        active_queries, converged_dfs = queries, []
        while True:
            candidates = map_batches(
                skew_aware_lookup(frontier, adjacency, "at", "inner"),
                _score_links,
                OFFER_SCHEMA,
            )
            shortlists = stage(
                coalesce_small_output(
                    merge_candidates(active_queries, candidates, beam)
                )
            )
            converged_dfs.append(shortlists.filter(~is_active))
            if (active_queries := shortlists.filter(is_active)).isEmpty():
                return reduce(DataFrame.union, converged_dfs)
            cutoff = shortlist_cutoff(beam).alias("to_beat")
            frontier = active_queries.select(
                "node", "vector", cutoff, explode(unexplored).alias("at")
            )

    def _contenders(self, shortlists: DataFrame, cutoffs: DataFrame) -> DataFrame:
        """Pair each query ``node`` with every candidate (``found``) whose exact score may reach its ``to_beat`` cutoff.

        This extends beyond the beam: if all its entries meet the cutoff it may have overflowed, so all are re-expanded.
        """
        adjacency = self._graph.read()
        with_cutoffs = stage(coalesce_small_output(shortlists.join(cutoffs, "node")))
        queries = with_cutoffs.select("node", "vector", "to_beat")
        is_saturated = (array_min("scores") >= col("to_beat")).alias("crowded")
        entries = inline(arrays_zip("neighbours", "scores", "fresh")).alias(
            "at", "score", "fresh"
        )
        eligible = with_cutoffs.select(*queries.columns, is_saturated, entries).filter(
            "score >= to_beat"
        )
        visited = eligible.select("node", "at")
        frontier = eligible.filter("crowded OR fresh").select(*queries.columns, "at")
        while not frontier.isEmpty():
            candidates = map_batches(
                skew_aware_lookup(frontier, adjacency, "at", "inner"),
                _score_links,
                OFFER_SCHEMA,
            )
            discovered = candidates.select(
                "node", explode("neighbours").alias("at")
            ).distinct()
            frontier = stage(
                coalesce_small_output(
                    discovered.join(visited, ["node", "at"], "left_anti").join(
                        queries, "node"
                    )
                )
            )
            visited = visited.union(frontier.select("node", "at"))
        return visited.withColumnRenamed("at", "found")

    def _rescored(self, candidates: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` rows per query by exact score. Only the smallest ids of duplicate vectors can qualify."""
        members = self._members.select(
            col("node").alias("found"), "vec_id", col("embedding").alias("other")
        )
        id_rank = dense_rank().over(Window.partitionBy("found").orderBy("vec_id"))
        eligible = members.withColumn("place", id_rank).filter(col("place") <= k)
        eligible = eligible.dropDuplicates(["found", "vec_id"])
        products = zip_with(
            "embedding", "other", lambda a, b: coalesce(a.cast("double") * b, lit(0.0))
        )
        score = aggregate(products, lit(0.0), lambda acc, x: acc + x).alias("score")
        return _best(
            join_on(candidates, eligible, ["found"]).select("node", "vec_id", score),
            "node",
            k,
        )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours of each one whose id is divisible by 20.

    ``recall`` is the fraction of true neighbours retrieved, measured against brute force on a sample of the queries.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    index = NeighbourIndex.build(vectors, create_scratch_folder(spark, "neighbours"))
    return index.search_to_recall(vectors.filter(col("vec_id") % 20 == 0))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_vectors = vectors.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    )
    derived_cols = (
        xxhash64("embedding").alias("node"),
        size("embedding").alias("dimensions"),
    )
    return valid_vectors.select(col("vec_id").cast("long"), "embedding", *derived_cols)


def _best(scored: DataFrame, partition_col: str, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(partition_col).orderBy(desc("score"), "vec_id")
    )
    return scored.withColumn("rank", rank).filter(col("rank") <= k)


def _build_search_edges(
    initial_graph: DataFrame, graph: DataFrame, nodes: DataFrame, degree: int
) -> DataFrame:
    """Build adjacency lists keyed by ``at``: a self-loop, forward and reverse edges, and a few initial graph edges.

    The latter are long-range edges that let a search escape tight clusters with only internal nearest neighbours.
    Near-duplicates all share the same few neighbours, so they are also linked to each other.
    """
    src = col("node").alias("at")
    local_edges = graph.select(
        src, explode(array_append("neighbours", col("node"))).alias("node")
    )
    long_range_edges = initial_graph.select(
        src, explode(F.filter("neighbours", lambda _, i: i % 8 == 7))
    )
    edges = local_edges.union(long_range_edges).union(
        get_top_incoming_edges(graph, degree).select("neighbour", "node")
    )
    edges = edges.union(build_near_duplicate_edges(nodes, degree))
    with_vectors = skew_aware_lookup(
        stage(coalesce_small_output(edges.distinct())), nodes, "node", "inner"
    ).repartition("at")
    return with_vectors.groupBy("at").agg(
        collect_list(struct("node", "vector")).alias("links")
    )


def _score_links(batches: Batches) -> Batches:
    for batch in batches:
        neighbours = batch["links"].flatten()
        row_idx = np.repeat(np.arange(len(batch)), batch["links"].value_lengths())
        (query_norms, query_directions), (norms, directions) = unpack_vectors(
            batch["vector"]
        ), unpack_vectors(neighbours.field("vector"))
        cosines = np.einsum(
            "ij,ij->i", query_directions[row_idx], directions
        ) + max_rounding_error(directions.shape[1])
        scores = cosines * query_norms[row_idx] * norms
        above_cutoff = scores > batch["to_beat"].to_numpy()[row_idx]
        candidate_ids = neighbours.field("node").to_numpy()[above_cutoff]
        yield from build_candidate_table(
            batch["node"].to_numpy(),
            row_idx[above_cutoff],
            candidate_ids,
            scores[above_cutoff],
        ).to_batches()
