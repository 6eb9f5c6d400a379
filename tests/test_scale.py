"""Check physical plans for the optimizations that keep jobs fast on large datasets."""

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import count, lit, spark_partition_id

from lintel.catalog import queries
from lintel.operators.skew import HOT_GROUP_SETTING, find_hot_keys
from lintel.plans.quality.deliveries import audit_csv_records
from lintel.plans.reports.prices import compute_geographic_rollup
from lintel.plans.warehouse.gold import (
    fact_table,
    read_gold_star,
    read_joined_star,
    property_dimension,
    create_gold_warehouse,
)
from lintel.plans.warehouse.rules import DEFAULT_AS_OF
from lintel.session import session_settings
from lintel.sources.buckets import BUCKETS_SETTING
from lintel.sources.star import Star
from tests.helpers import (
    assert_matches_sql,
    with_read_counter,
    plan_of,
    recorded_writes,
)

# Disable automatic broadcast joins so that small tables get the same plans as large ones.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan(spark, data_dir):
    with session_settings(spark, NO_BROADCAST_CONF):
        yield lambda name: plan_of(queries()[name](spark, data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "standardize_text",
        "convert_types",
        "parse_price_currency",
        "normalize_listing_dates",
        "check_row_rules",
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(plan, name):
    assert not re.search("Exchange|Python|Arrow", plan(name))


def test_deduplication_applies_window_group_limit_before_single_shuffle(plan):
    operators = re.findall(
        r"^\(\d+\) (Exchange|WindowGroupLimit)",
        plan("dedup_latest_listing"),
        re.MULTILINE,
    )
    assert operators == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]


def test_reports_use_column_pruning_and_predicate_pushdown(plan):
    assert "ReadSchema: struct<location_key:bigint>\n" in plan("listings_by_country")
    assert re.search(
        r"PushedFilters: .*GreaterThan\(price,0.0\)", plan("rolling_unit_price")
    )


def test_uniqueness_and_relationship_checks_reuse_dimension_exchange(spark, data_dir):
    result_df = queries()["quality_suite"](spark, data_dir)
    result_df.collect()
    assert (
        len(re.findall(r"^\(\d+\) ReusedExchange", plan_of(result_df), re.MULTILINE))
        == 3
    )


def test_bucketed_gold_tables_are_derived_and_joined_without_shuffle(
    spark, awkward_dir
):
    with session_settings(spark, {**NO_BROADCAST_CONF, BUCKETS_SETTING: "5"}):
        warehouse = create_gold_warehouse(spark, awkward_dir, DEFAULT_AS_OF)
        silver = warehouse.table("silver").read()
        star = read_gold_star(warehouse)
        for df in (
            fact_table(silver),
            property_dimension(silver),
            star.joined(properties=["property_type"]),
        ):
            assert "Exchange" not in plan_of(df)
        assert (
            read_joined_star(warehouse).count()
            == silver.filter("listing_id IS NOT NULL").count()
        )


@pytest.mark.parametrize("way", [Star.joined, Star.unambiguous, Star.widened])
def test_hot_key_duplicated_on_both_sides_uses_skew_join_without_fan_out(spark, way):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS property_key", "0 AS created_at"
    )
    facts = skewed_df.withColumnRenamed("id", "listing_key")
    properties = skewed_df.drop("id").selectExpr("*", "'house' AS kind")
    with session_settings(spark, {**NO_BROADCAST_CONF, **AGGRESSIVE_SKEW_JOIN_CONF}):
        joined_df = way(Star(facts, None, properties, None), properties=["kind"])
        assert joined_df.toArrow().num_rows in (60_000, 90_000)
        assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("hot_key", ["'hot'", "NULL"])
def test_hot_key_is_salted_with_aqe_disabled(spark, hot_key):
    ids_df = spark.range(0, 90_000, 1, 8).withColumn("created_at", lit(0))
    facts = ids_df.selectExpr(f"IF(id % 3 = 0, {hot_key}, string(id)) AS property_key")
    properties = ids_df.selectExpr(
        "IF(id = 0, 'hot', string(id)) AS property_key", "created_at", "'house' AS kind"
    )
    with session_settings(
        spark,
        {
            **NO_BROADCAST_CONF,
            "spark.sql.adaptive.enabled": "false",
            HOT_GROUP_SETTING: "1000",
        },
    ):
        joined_df = Star(facts, None, properties, None).widened(properties=["kind"])
        partition_counts_df = (
            joined_df.withColumn("task", spark_partition_id())
            .groupBy("task")
            .agg(count("*"), count("kind"))
        )
        _, row_counts, match_counts = zip(*partition_counts_df.collect())
    assert (sum(row_counts), sum(match_counts)) == (
        90_000,
        60_000 if hot_key == "NULL" else 90_000,
    )
    assert max(row_counts) < 90_000 / 5


def test_find_hot_keys_returns_all_keys_above_threshold(spark):
    with session_settings(spark, {HOT_GROUP_SETTING: "99"}):
        hot_keys = find_hot_keys(
            spark.range(5000).selectExpr("IF(id < 2500, id % 25, id) AS key"), "key"
        )
    assert sorted(hot_keys) == list(range(25))


def test_rollup_scans_fact_table_twice(spark, awkward_dir):
    star = Star.read(spark, awkward_dir)
    facts, read_counter = with_read_counter(star.facts, "location_key")
    assert_matches_sql(
        compute_geographic_rollup(replace(star, facts=facts)),
        "market_rollup",
        awkward_dir,
    )
    assert read_counter.value == 2 * star.facts.count()


def count_shuffled_rows(df):
    """Execute the DataFrame and return the number of shuffle records written by its Exchange nodes."""
    df.toArrow()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    for node in nodes:
        nodes.extend(node.children().apply(n) for n in range(node.children().size()))
        total += (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
    return total


def test_csv_audit_distributes_large_file_across_partitions(spark):
    export_df = spark.range(1).selectExpr(
        "id AS file_id", "'bulk' AS file_name", "repeat('a,b\\n', 30000) AS content"
    )
    audit_df = audit_csv_records(export_df)
    assert (
        re.search(r"hashpartitioning\(file_id#\d+L, FLOOR", plan_of(audit_df))
        and audit_df.first().rows_read == 29_999
    )


def test_anomaly_scoring_joins_imputed_rows_once_per_peer_grouping(spark, awkward_dir):
    with recorded_writes() as written_dfs:
        queries()["listing_anomaly_scores"](spark, awkward_dir)
    (scored_df,) = (df for df in written_dfs if "anomaly_score" in df.columns)
    assert len(re.findall(r"^\(\d+\) \w+Join", plan_of(scored_df), re.MULTILINE)) == 3
