"""Recall of an inner-product search, measured against brute-force ground truth.

A bounded sample of queries is sent to every task, which scores it against its partition block by block and keeps only
the top-k scores. A measurement therefore takes one pass over the vectors, with at most one block in memory per task.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    row_number,
    xxhash64,
)

from lintel.llm.shortlists import as_matrix
from lintel.operators.group_batches import Batches, map_batches

# Upper bound on the error from summing products in a different order, relative to the sum of their absolute values.
_ROUNDING_TOLERANCE = 1e-12
_BLOCK_ROWS = 2048


def measure_recall(
    results: DataFrame,
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    n_samples: int = 256,
) -> float:
    """Return recall@k of the search ``results`` against ``corpus``, over at most ``n_samples`` random ``queries``.

    ``queries`` and ``corpus`` have a non-null ``vec_id`` and a finite ``embedding``; ``results`` has the ``query_id``
    and ``score`` of each result. Self-matches are excluded, duplicate corpus rows count once, and a result that ties
    with the last true neighbour counts as a hit. If there are no true neighbours, the recall is 1.
    """
    sample = (
        queries.select("vec_id", "embedding")
        .distinct()
        .orderBy(xxhash64("vec_id", "embedding"))
        .limit(n_samples)
    )
    if not len(query_table := sample.toArrow()):
        return 1.0
    embeddings = query_table["embedding"].combine_chunks()
    query_matrix = as_matrix(embeddings, embeddings.value_lengths().to_numpy().max())
    score_fn = partial(
        _compute_top_k_scores, query_table["vec_id"].to_numpy(), query_matrix, k
    )
    local_top_k = map_batches(
        corpus.select("vec_id", "embedding").distinct(),
        score_fn,
        "query_id long, score double",
    )

    rank = row_number().over(Window.partitionBy("query_id").orderBy(desc("score")))
    ground_truth = local_top_k.withColumn("rank", rank).filter(col("rank") <= k)
    thresholds = ground_truth.groupBy("query_id").agg(
        F.min("score").alias("bar"), count("*").alias("wanted")
    )
    per_query = thresholds.join(
        results.select("query_id", "score"), "query_id", "left"
    ).groupBy("query_id", "wanted")
    hits = per_query.agg(count_if(col("score") >= col("bar")).alias("hits"))
    return hits.agg(
        coalesce(F.sum(least("hits", "wanted")) / F.sum("wanted"), lit(1.0))
    ).first()[0]


def _compute_top_k_scores(
    query_ids: np.ndarray, queries: np.ndarray, k: int, batches: Batches
) -> Batches:
    """Yield each query's top ``k`` scores within this partition, minus the rounding error bound."""
    top_scores = np.full((len(queries), k), -np.inf)
    for block in (
        batch.slice(start, _BLOCK_ROWS)
        for batch in batches
        for start in range(0, len(batch), _BLOCK_ROWS)
    ):
        vectors = as_matrix(block["embedding"], queries.shape[1]).T
        scores = queries @ vectors - _ROUNDING_TOLERANCE * (
            np.abs(queries) @ np.abs(vectors)
        )
        scores[query_ids[:, None] == block["vec_id"].to_numpy()] = -np.inf
        top_scores = np.partition(np.hstack([top_scores, scores]), -k)[:, -k:]
    query_idx, score_idx = np.nonzero(top_scores > -np.inf)
    yield pa.record_batch(
        {"query_id": query_ids[query_idx], "score": top_scores[query_idx, score_idx]}
    )
