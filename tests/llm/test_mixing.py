import random
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from lintel.llm import cube
from lintel.llm.corpus import (
    apply_copy_counts,
    build_copy_estimator,
    explode_copies,
    row_key,
)
from lintel.llm.cube import LANDING_UNITS, run_flight_phase, run_landing_phase
from lintel.llm.mixing import MixConfig, mix_sources, plan_mix, source_mix
from lintel.operators.skew import HOT_GROUP_SETTING
from lintel.session import session_settings
from tests.helpers import make_df, recorded_stages, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    read_table_rows,
)


def compute_expected_targets(sizes, weights=(5, 2, 1)):
    """Compute per-source targets, capping sources and redistributing the excess until none exceeds its limit."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    source_weights = {
        source: weights[n % len(weights)] for n, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining_budget, uncapped = (
            1.5 * sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        allocations = {
            source: remaining_budget
            * source_weights[source]
            / sum(source_weights[other] for other in uncapped)
            for source in uncapped
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped
                if allocations[source] > 2 * sizes[source]
            }
        ):
            return capped | allocations
        capped |= newly_capped


def assert_balanced(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows, epochs = by_source[source], target / max(sizes[source], 1)
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert all(
            abs(row.copies - epochs) < 1 and row.taken == row.copies * row.size
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert abs(sum(row.copies for row in rows) - epochs * len(rows)) < 2


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.uniform(0.05, 0.95, 60)
    sizes = rng.lognormal(5, 1.5, 60).round()
    trials = np.array(
        [run_flight_phase(probabilities, sizes, rng) for _ in range(1500)]
    )
    assert np.allclose(trials.sum(axis=1), probabilities.sum()) and np.allclose(
        trials @ sizes, probabilities @ sizes
    )
    assert (trials % 1 > 0).sum(axis=1).max() <= LANDING_UNITS
    assert np.abs(trials.mean(axis=0) - probabilities).max() < 0.05


def test_flight_phase_handles_equal_size_units():
    probabilities = run_flight_phase(
        np.full(100, 0.25), np.full(100, 7.0), np.random.default_rng(0)
    )
    assert run_landing_phase(probabilities, np.full(100, 7.0)).sum() == 25


def test_landing_phase_selects_sample_closest_to_expected_size():
    assert run_landing_phase(
        np.array([1, 0.5, 0.5, 0.5, 0]), np.array([99.0, 10, 30, 45, 99])
    ).tolist() == [1, 1, 1, 0, 0]


def test_every_corpus_source_meets_its_target(spark, data_dir):
    plan = source_mix(spark, data_dir).collect()
    sizes = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_table_rows(data_dir, "documents")
    }
    assert sorted((row.doc_id, row.size) for row in plan) == sorted(sizes.items())
    assert_balanced(plan)


def test_skewed_source_is_balanced_across_blocks_regardless_of_partitioning(
    spark, any_route
):
    rng = random.Random(0)
    docs = documents(
        spark, [(n, "w " * rng.randrange(300), "abcccc"[n % 6]) for n in range(900)]
    )
    plan = plan_mix(docs, block_docs=60)
    assert_balanced(plan.collect())
    assert collect_sorted(plan, "doc_id", "copies") == collect_sorted(
        plan_mix(docs.repartition(5), block_docs=60), "doc_id", "copies"
    )


def test_heavily_duplicated_row_is_sampled_in_small_blocks_and_replicated_as_planned(
    spark,
):
    docs = documents(
        spark,
        [(None, "one two", "a")] * 600 + [(n, "one two", "a") for n in range(200)],
    )
    with patch.object(
        cube, "map_whole_groups", wraps=cube.map_whole_groups
    ) as map_groups_spy:
        with session_settings(spark, {HOT_GROUP_SETTING: "50"}):
            assert_balanced(plan_mix(docs, block_docs=100).collect())
    block_counts_df = (
        map_groups_spy.call_args_list[0].args[0].groupBy("stratum", "block").count()
    )
    assert block_counts_df.agg(F.max("count")).first()[0] < 200
    copy_counts = Counter(row.doc_id for row in mix_sources(docs).collect())
    assert (
        copy_counts.total() == 1200
        and 850 < copy_counts.pop(None) < 950
        and set(copy_counts.values()) == {1, 2}
    )


def test_explode_copies_spreads_large_counts_across_partitions(spark):
    copy_counts = [("none", 0), ("one", 1), ("a run", 10), ("flood", 995)]
    with session_settings(spark, {HOT_GROUP_SETTING: "10"}):
        exploded_df = explode_copies(
            make_df(spark, "key string, times long", copy_counts), "times"
        )
    assert sorted(collect_sorted(exploded_df)) == sorted(
        (key, n) for key, count in copy_counts for n in range(count)
    )
    assert (
        max(Counter(collect_sorted(exploded_df.select(spark_partition_id()))).values())
        < 300
    )


def test_named_weights_exclude_unlisted_sources(spark):
    docs = documents(
        spark, [(n, "one two", ["a", "b", None][n % 3]) for n in range(30)]
    )
    mixed_df = mix_sources(docs, MixConfig({"a": 3, None: 1}, budget=2 / 3))
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 15, None: 5}


def test_edge_case_rows_are_planned_individually_and_replicated_as_planned(spark):
    docs = make_edge_case_documents(spark)
    plan = plan_mix(docs).collect()
    mixed_df = mix_sources(docs)
    assert len(plan) == len(EDGE_CASE_ROWS) and mixed_df.dtypes == docs.dtypes
    assert_balanced(plan)
    planned_counts = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert Counter(collect_sorted(mixed_df, "doc_id", "source")) == planned_counts


def test_empty_input_or_empty_texts_produce_empty_mix(spark):
    assert mix_sources(documents(spark, [])).collect() == []
    assert (
        collect_sorted(
            plan_mix(documents(spark, [None, ""])), "size", "target", "taken"
        )
        == [(0, 0.0, 0)] * 2
    )


def test_mix_avoids_shuffling_most_document_text(spark):
    text_expr = "concat_ws(' ', transform(sequence(1, 60), n -> sha2(concat(id, '/', n), 256))) AS text"
    docs = spark.range(0, 3000, 1, 4).selectExpr(
        "id AS doc_id", text_expr, "string(id % 3) AS source"
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recorded_stages(spark) as stages:
        mixed_table = mix_sources(docs).toArrow()
    assert Counter(mixed_table["doc_id"].to_pylist()) == Counter(
        dict(collect_sorted(plan_mix(docs), "doc_id", "copies"))
    )
    assert 0 < sum(stage.shuffleWriteBytes() for stage in stages) < 3000 * 60 * 64 / 5


def test_apply_copy_counts_corrects_wrong_estimates_and_handles_rare_counts(spark):
    docs = spark.range(0, 6000, 1, 2).selectExpr(
        "id % 5000 AS doc_id", "'text' AS text"
    )
    copy_counts_df = (
        docs.select(row_key()).groupBy("key").agg(F.count("*").alias("present"))
    )
    copy_counts_df = copy_counts_df.withColumn("copies", col("key.doc_id") % 7)
    mixed_df = apply_copy_counts(
        docs, copy_counts_df, build_copy_estimator(copy_counts_df)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        {n: n % 7 for n in range(5000)}
    )
