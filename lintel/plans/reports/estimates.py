"""Sketches and samples with bounded size and known error, for when exact results are too expensive to compute."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    trunc,
    xxhash64,
)

from lintel.catalog import query
from lintel.functions.text import is_blank, lower_case
from lintel.operators.dedup import top_per_key
from lintel.operators.joins import join_on
from lintel.operators.quantiles import quantiles
from lintel.operators.reshape import explode_variants, expand_grouping_sets
from lintel.plans.warehouse.rules import parse_typed_columns
from lintel.plans.warehouse.silver import latest_versions
from lintel.schema import CITY, NUMBER_COLUMNS
from lintel.sources.inputs import read_input
from lintel.sources.scratch import stage
from lintel.sources.star import Star, has_price, weighted_count
from lintel.sources.tables import create_scratch_table

PERCENTILES = (10, 25, 50, 75, 90)

# 2**14 hashes per month: at most 128 kB, with a standard error of 0.8%.
_LOG_SKETCH_SIZE = 14


def estimate_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Return each column's non-null count and approximate median, with a rank error of at most ``rank_error``."""
    metrics = (
        {
            "column_name": lit(name),
            "value_count": count(name),
            "approx_median": percentile_approx(
                col(name).cast("double"), 0.5, round(1 / rank_error)
            ),
        }
        for name in columns
    )
    return df.agg(explode_variants(metrics))


def estimate_price_percentiles(star: Star, rank_error: float = 0.008) -> DataFrame:
    """Estimate the price ``PERCENTILES`` overall, per country and per city, to within ``rank_error``.

    The facts are scanned once to build a sketch per city. Evenly spaced quantiles of each sketch then represent the
    city's listings at all three levels. The sketches use a third of the error budget and the spacing uses the rest.
    """
    num_points = math.ceil(0.75 / rank_error)
    price_quantiles = percentile_approx(
        "price",
        [(i + 0.5) / num_points for i in range(num_points)],
        math.ceil(3 / rank_error),
    )
    by_city = star.joined(CITY).filter(has_price()).groupBy(*CITY, "weight")
    city_quantiles = stage(
        by_city.agg(weighted_count().alias("listings"), price_quantiles.alias("price"))
    )

    grouping_sets = {"total": (), "country": ("country",), "city": CITY}
    expanded_df = expand_grouping_sets(
        city_quantiles, "geo_level", grouping_sets
    ).withColumn("price", explode("price"))
    probabilities = {f"p{pct}": pct / 100 for pct in PERCENTILES}
    percentiles_df = quantiles(
        expanded_df, ["geo_level", *CITY], col("price"), probabilities, "listings"
    )
    listing_count = expr(f"value_count div {num_points}")
    rows = (
        {"pct": lit(pct), "value_count": listing_count, "approx_price": col(f"p{pct}")}
        for pct in PERCENTILES
    )
    return percentiles_df.select("geo_level", *CITY, explode_variants(rows))


def build_monthly_id_sketches(df: DataFrame) -> DataFrame:
    """Count the rows with a listing id per month, and build a theta sketch of those ids.

    The sketch keeps the smallest hashes, so it depends only on the set of ids, not on duplicates or row order.
    """
    month = trunc(to_date("ingestion_timestamp"), "month")
    by_month = df.filter(~is_blank("listing_id")).groupBy(month.alias("month"))
    return by_month.agg(
        count("*").alias("row_count"),
        theta_sketch_agg("listing_id", _LOG_SKETCH_SIZE).alias("ids"),
    )


def estimate_distinct_ids_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into row counts and approximate distinct counts per month, per year and overall."""
    month_str = col("month").cast("string")
    periods = sketches.withColumn(
        "period",
        explode(array(month_str.substr(1, 7), month_str.substr(1, 4), lit("all"))),
    )
    return periods.groupBy("period").agg(
        F.sum("row_count").alias("row_count"),
        theta_sketch_estimate(theta_union_agg("ids", _LOG_SKETCH_SIZE)).alias(
            "approx_listings"
        ),
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return every value with a relative frequency of at least ``support``, and none below ``support - error``.

    Uses a single pass with a fixed number of counters per column. With m counters, a count is off by at most 3.5 / m
    of the rows, which is kept below half of ``error``.
    """
    threshold = support - error / 2
    k = math.ceil(1 / (support - error)) + 1
    num_counters = math.ceil(8 / error)
    top_k_exprs = (
        call_function("approx_top_k", col(name), lit(k), lit(num_counters)).alias(name)
        for name in columns
    )
    top_k_df = df.agg(count("*").alias("_rows"), *top_k_exprs).unpivot(
        "_rows", list(columns), "column_name", "top"
    )
    value_counts = top_k_df.select(
        "_rows", "column_name", inline("top").alias("frequent_value", "approx_count")
    )
    is_frequent = col("approx_count") >= col("_rows") * threshold
    return value_counts.filter(isnotnull("frequent_value") & is_frequent).drop("_rows")


def stratified_sample(
    df: DataFrame, stratum: str, key: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` of the unique keys per stratum, taking the smallest seeded hashes for reproducibility."""
    sample_df = top_per_key(
        df, [stratum], [xxhash64(lit(seed), key), key], size, "draw_no"
    )
    stratum_sizes = df.groupBy(stratum).agg(count("*").alias("stratum_size"))
    return join_on(sample_df, stratum_sizes, [stratum]).select(
        stratum, "draw_no", "stratum_size", key
    )


@query
def approx_imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the six medians used for imputation in silver.

    Uses a single pass with one sketch per column instead of counting every distinct value. The rank error of each
    estimate is at most 0.05%.
    """
    typed_df = parse_typed_columns(
        latest_versions(read_input(spark, data_dir, "raw_listings"), NUMBER_COLUMNS)
    )
    return estimate_medians(typed_df, NUMBER_COLUMNS)


@query
def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles for every city, every country and the whole market.

    Counts are exact, and the rank error of each percentile is less than one percentage point.
    """
    return estimate_price_percentiles(Star.read(spark, data_dir))


@query
def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each month's listing ids, and use the sketches to estimate distinct listings per period.

    Distinct counts are not additive, but sketches can be merged, so the yearly and overall estimates need no second
    scan.
    """
    bronze, updates = (
        read_input(spark, data_dir, name)
        for name in ("raw_listings", "listing_updates")
    )
    sketch_table = create_scratch_table(spark, "monthly-ids")
    sketch_table.replace(
        build_monthly_id_sketches(bronze.union(updates.select(*bronze.columns)))
    )
    return estimate_distinct_ids_by_period(sketch_table.read())


@query
def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values in bronze's high-cardinality columns: mode candidates, placeholder ids and hot keys.

    Any value in at least 0.5% of the rows is guaranteed to appear, and its count is off by at most 0.1% of the rows.
    """
    return find_frequent_values(
        read_input(spark, data_dir, "raw_listings"),
        ["listing_id", "city", "neighborhood", "price"],
    )


@query
def stratified_review_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 1
) -> DataFrame:
    """Draw a reproducible random sample of listings, stratified by city, for manual review of the cleaning.

    Each city contributes ``size`` listings, or all of them if it has fewer, so that small cities and misspelled names
    are also covered. A different ``seed`` gives a different sample.
    """
    listings = latest_versions(
        read_input(spark, data_dir, "raw_listings").filter("listing_id IS NOT NULL"),
        ["city"],
    )
    population = stage(listings.select(lower_case("city").alias("city"), "listing_id"))
    return stratified_sample(population, "city", "listing_id", size, seed)
