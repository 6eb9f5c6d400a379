import pytest
from pyspark.sql.functions import count, count_distinct, expr, spark_partition_id

from lintel.operators.diff import diff_snapshots
from lintel.operators.joins import join_on, lookup
from lintel.operators.profile import profile_columns
from lintel.operators.regression import LinearModel
from lintel.operators.reshape import expand_grouping_sets, repeat_rows
from tests.helpers import assert_same_rows, make_df, recorded_stages, collect_sorted


def test_null_keys_match_in_join_but_not_in_lookup(spark):
    left = make_df(spark, "key string, a int", [(None, 1), ("", 2)])
    right = make_df(spark, "key string, b int", [(None, 10), ("x", 30)])
    assert_same_rows(
        join_on(left, right, ["key"], "full").collect(),
        [(None, 1, 10), ("", 2, None), ("x", None, 30)],
    )
    assert_same_rows(
        lookup(left, right, ["key"]).collect(), [(None, 1, None), ("", 2, None)]
    )


def test_snapshot_diff_detects_inserts_deletes_and_updates(spark):
    schema = "id string, a string, b string"
    old_df = make_df(
        spark,
        schema,
        [
            ("same", None, "x"),
            ("gone", None, None),
            (None, None, "x"),
            ("both", "1", "2"),
        ],
    )
    new_df = make_df(
        spark,
        schema,
        [
            ("same", None, "x"),
            ("come", None, None),
            (None, "", "x"),
            ("both", "2", "1"),
        ],
    )
    assert_same_rows(
        collect_sorted(
            diff_snapshots(old_df, new_df, ["id"], ["a", "b"]),
            "id",
            "change_type",
            "changed_columns",
        ),
        [
            ("gone", "delete", None),
            ("come", "insert", None),
            (None, "update", "a"),
            ("both", "update", "a,b"),
        ],
    )


def test_grouping_sets_null_out_unused_keys(spark):
    df = make_df(spark, "a string, b string, n int", [("x", "y", 1)])
    expanded_df = expand_grouping_sets(
        df, "level", {"all": (), "by a": ("a",), "by both": ("a", "b")}
    )
    assert collect_sorted(expanded_df) == [
        ("all", None, None, 1),
        ("by a", "x", None, 1),
        ("by both", "x", "y", 1),
    ]


def test_repeat_rows_splits_large_counts_across_partitions(spark):
    df = make_df(
        spark, "key string, times bigint", [("many", 95_001), ("one", 1), ("none", 0)]
    )
    repeated_df = repeat_rows(df, "times").withColumn("task", spark_partition_id())
    repeated_stats, single_stats = collect_sorted(
        repeated_df.groupBy("key").agg(count("*"), count_distinct("task") > 1)
    )
    assert (repeated_stats, single_stats) == (("many", 95_001, True), ("one", 1, False))


def test_profile_counts_nan_and_signed_zero_once_and_blanks_as_non_null(spark):
    nan = float("nan")
    df = make_df(
        spark,
        "t string, x double",
        [("🏠🏠🏠", nan), (" ", nan), ("", 0.0), (None, -0.0), (None, None)],
    )
    assert collect_sorted(profile_columns({"table": df})) == [
        ("table", "t", 1, 5, 2, 3, 2, 3, "", 1),
        ("table", "x", 2, 5, 1, 2, None, None, None, None),
    ]


def test_linear_model_fits_and_handles_nulls_outliers_and_unseen_categories(spark):
    train_df = spark.range(1000).selectExpr(
        "id % 11 AS x", "IF(id % 2 = 0, 'a', 'b') AS kind"
    )
    model = LinearModel.fit(
        train_df, expr("3 * x + IF(kind = 'a', 10, 0)"), ["x"], ["kind"]
    )
    test_df = make_df(
        spark,
        "x bigint, kind string",
        [(2, "a"), (None, "b"), (10**15, "b"), (0, "unseen")],
    )
    predictions = [row.value for row in model.predict(test_df, "value").collect()]
    assert predictions == pytest.approx([16, 15, 30, 5], abs=0.05)


def test_profile_limits_shuffle_records_per_task(spark):
    df = spark.range(0, 100_000, 1, 4).selectExpr("id", "string(id) AS name")
    with recorded_stages(spark) as stages:
        profile = collect_sorted(
            profile_columns({"table": df}, cells_per_task=5000),
            "column_name",
            "distinct_count",
        )
    assert profile == [("id", 100_000), ("name", 100_000)]
    assert (
        0
        < max(stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages)
        <= 5000
    )
