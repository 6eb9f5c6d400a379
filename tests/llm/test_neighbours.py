import re
from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pytest

from lintel.llm.neighbours import NeighbourIndex, nearest_embeddings
from lintel.llm.nn_descent import run_nn_descent, build_initial_graph
from lintel.llm.recall import measure_recall
from lintel.llm.shortlists import pack_node_vectors
from lintel.operators.skew import HOT_GROUP_SETTING
from lintel.session import session_settings
from tests.helpers import make_df, plan_of, recorded_writes, collect_sorted
from tests.llm.corpora import read_table_rows, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def make_vectors_df(spark, matrix, first_id=0):
    return make_df(spark, VECTOR_SCHEMA, list(enumerate(matrix.tolist(), first_id)))


def recall(result_df, queries, matrix, k=20):
    """Validate the ranking and scores, then return recall@k against the exact nearest neighbours."""
    rows_by_query, hits = defaultdict(list), 0
    for row in sorted(result_df.collect(), key=lambda row: row.rank):
        rows_by_query[row.query_id].append(row)
    assert rows_by_query.keys() == queries.keys()
    for query_id, rows in rows_by_query.items():
        scores = (matrix.astype(np.float64) * queries[query_id]).sum(axis=1)
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12
        )
        true_neighbours = [
            n for n in np.argsort(-scores, kind="stable") if n != query_id
        ][:k]
        hits += len({row.vec_id for row in rows} & set(true_neighbours))
    return hits / (k * len(queries))


def test_nn_descent_refines_random_graph_into_knn_graph(spark):
    matrix = np.random.default_rng(0).normal(size=(12_000, 6))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    true_neighbours = np.argsort(-matrix[:200] @ matrix.T)[:, 1:13]

    def graph_recall(graph):
        adjacency_rows = graph.filter("node < 200").collect()
        return (
            sum(
                len(set(row.neighbours) & set(true_neighbours[row.node]))
                for row in adjacency_rows
            )
            / true_neighbours.size
        )

    initial_graph = build_initial_graph(
        pack_node_vectors(
            make_vectors_df(spark, matrix).withColumnRenamed("vec_id", "node"), 6
        ),
        12,
    )
    assert (
        graph_recall(initial_graph) < 0.3
        and graph_recall(run_nn_descent(initial_graph, 12, 0.2)) > 0.9
    )


def test_recall_on_embeddings_table(spark, large_dir):
    matrix = np.array(
        [row["embedding"] for row in read_table_rows(large_dir, "embeddings")]
    )
    queries = {n: matrix[n] for n in range(0, len(matrix), 20)}
    assert recall(nearest_embeddings(spark, large_dir), queries, matrix) >= 0.95


def test_recall_with_varying_norms_tight_clusters_duplicates_and_unindexed_queries(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24))
    clustered = centres[rng.integers(0, 30, 2000)] + rng.normal(0, 0.1, (2000, 24))
    scattered = rng.normal(size=(2000, 24)) * rng.lognormal(-0.7, 0.5, (2000, 1))
    matrix = rng.permutation(
        np.vstack([clustered, scattered, [centres[0]] * 2000])
    ).astype(np.float32)
    unindexed_queries = rng.normal(size=(50, 24)).astype(np.float32)

    index = NeighbourIndex.build(make_vectors_df(spark, matrix), str(tmp_path))
    result_df = index.search(
        make_vectors_df(spark, matrix[:100]).union(
            make_vectors_df(spark, unindexed_queries, -50)
        )
    )
    assert (
        recall(result_df.filter("query_id >= 0"), dict(enumerate(matrix[:100])), matrix)
        >= 0.95
    )
    assert (
        recall(
            result_df.filter("query_id < 0"),
            dict(enumerate(unindexed_queries, -50)),
            matrix,
        )
        >= 0.9
    )


def test_search_is_exact_among_thousands_of_near_duplicates(spark, tmp_path):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=24)
    near_duplicates = centre + rng.normal(0, 1e-4, (3000, 24))
    matrix = np.vstack([near_duplicates, rng.normal(size=(500, 24))]).astype(np.float32)
    queries = np.vstack([centre + rng.normal(0, 0.3, (5, 24)), matrix[:5]]).astype(
        np.float32
    )
    result_df = NeighbourIndex.build(
        make_vectors_df(spark, matrix), str(tmp_path)
    ).search(make_vectors_df(spark, queries, -5))
    assert recall(result_df, dict(enumerate(queries, -5)), matrix) == 1


def test_measure_recall_handles_ties_and_excludes_self_matches(spark):
    vectors_df = make_df(
        spark,
        VECTOR_SCHEMA,
        [(0, [9, 0]), (1, [3]), (1, [3]), (2, [2, 1]), (3, [2, 5]), (4, [1, 7, 7])],
    )
    queries_df = vectors_df.filter("vec_id = 0")
    result_schema = "query_id long, score double"
    for scores, expected in [((27.0, 18.0), 1.0), ((27.0, 9.0), 0.5), ((), 0.0)]:
        assert (
            measure_recall(
                make_df(spark, result_schema, [(0, score) for score in scores]),
                queries_df,
                vectors_df,
                2,
            )
            == expected
        )
    empty_df = make_df(spark, result_schema, [])
    assert (
        measure_recall(empty_df, queries_df, queries_df, 2)
        == measure_recall(empty_df, vectors_df.limit(0), vectors_df, 2)
        == 1.0
    )


def test_beam_width_increases_until_target_recall_is_reached(spark, tmp_path):
    matrix = np.random.default_rng(2).normal(size=(1500, 48)).astype(np.float32)
    index = NeighbourIndex.build(
        make_vectors_df(spark, matrix), str(tmp_path), degree=6
    )
    with patch.object(
        NeighbourIndex, "search", autospec=True, side_effect=NeighbourIndex.search
    ) as search_spy:
        result_df = index.search_to_recall(
            make_vectors_df(spark, matrix[:60]), target=0.9, beam=1
        )
    assert search_spy.call_count > 1
    assert (
        0.9
        <= result_df.first().recall
        == pytest.approx(recall(result_df, dict(enumerate(matrix[:60])), matrix))
    )


def test_search_salts_hub_node_and_uses_bucketed_edge_scan(spark, tmp_path):
    matrix = np.random.default_rng(3).uniform(size=(400, 8)).astype(np.float32)
    matrix[7] *= 1000
    settings = {HOT_GROUP_SETTING: "100", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, settings), recorded_writes() as written_dfs:
        result_df = NeighbourIndex.build(
            make_vectors_df(spark, matrix), str(tmp_path)
        ).search(make_vectors_df(spark, matrix))
        assert recall(result_df, dict(enumerate(matrix)), matrix) >= 0.99
        scoring_plans = [
            plan for plan in map(plan_of, written_dfs) if "_score_links" in plan
        ]
    assert scoring_plans and all("Bucketed: true" in plan for plan in scoring_plans)
    assert any(
        re.search(r"keys \[2\]: \[at#\w+, _salt#", plan) for plan in scoring_plans
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (7, [1, 0]),
        (3, [1, 5]),
        (4, [-2]),
        (5, [2.0**100, 0, 9]),
        (None, [9, 9]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, [*rows, *enumerate(invalid_vectors, 20)])
    )
    result_df = NeighbourIndex.build(vectors_df, str(tmp_path)).search(
        vectors_df.filter("vec_id = 0 OR vec_id >= 20")
    )
    assert collect_sorted(result_df) == [
        (0, 1, 5, 2.0**100),
        (0, 2, 3, 1.0),
        (0, 3, 7, 1.0),
        (0, 4, 4, -2.0),
    ]


def test_empty_or_single_vector_index_returns_no_neighbours(spark, tmp_path):
    empty_df = make_df(spark, VECTOR_SCHEMA, [])
    single_df = make_df(spark, VECTOR_SCHEMA, [(0, [1.0])])
    assert (
        NeighbourIndex.build(empty_df, str(tmp_path / "empty"))
        .search(single_df)
        .collect()
        == []
    )
    index = NeighbourIndex.build(single_df, str(tmp_path / "lone"))
    assert index.search(single_df).collect() == index.search(empty_df).collect() == []
