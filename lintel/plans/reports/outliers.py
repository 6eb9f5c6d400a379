"""Outlier detection for prices that are within the fixed bounds but implausible for their location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    first,
    greatest,
    least,
    lit,
    log,
    sqrt,
    when,
)

from lintel.catalog import query
from lintel.operators.joins import join_on
from lintel.operators.quantiles import with_quantiles
from lintel.operators.reshape import repeat_rows, union_all
from lintel.operators.skew import fits_one_task
from lintel.schema import CITY
from lintel.sources.scratch import stage
from lintel.sources.star import Star, weighted_count, weighted_mean

# Keep values that are exactly on a clipping bound, even if floating-point error puts them slightly outside it.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-9


def find_iqr_outliers(
    star: Star, min_listings: int = 8, iqr_factor: float = 1.5
) -> DataFrame:
    """Return listings whose unit price is more than ``iqr_factor`` IQRs outside their peer group's quartiles."""
    peer_keys = [*CITY, "property_type"]
    prices = stage(
        star.priced()
        .joined(CITY, ["property_type"])
        .select("listing_key", *peer_keys, "unit_price", "weight")
    )
    price = col("unit_price")
    q1 = col("q1")
    q3 = col("q3")
    with_quartiles = with_quantiles(
        prices,
        peer_keys,
        price,
        {"q1": 0.25, "q3": 0.75},
        "weight",
        is_small=fits_one_task(prices),
    )
    side = when(price < q1 - iqr_factor * (q3 - q1), "low").when(
        price > q3 + iqr_factor * (q3 - q1), "high"
    )
    outliers = (
        with_quartiles.filter(col("value_count") >= min_listings)
        .withColumn("side", side)
        .filter("side IS NOT NULL")
    )
    return repeat_rows(outliers.drop("value_count"), "weight")


def sigma_clip_prices(
    star: Star, num_stddevs: float = 3.0, max_iterations: int = 20
) -> DataFrame:
    """Sigma-clip each city's log unit prices until convergence or ``max_iterations``.

    A city's retained prices always form a contiguous range, so the state is one row per city, and each iteration is a
    single aggregation over the cities that have not converged.
    """
    prices = stage(
        star.priced()
        .joined(CITY)
        .select(*CITY, "unit_price", log("unit_price").alias("y"), "weight")
    )
    remaining = prices.withColumns(
        {"centre": lit(0.0), "row_count": lit(None).cast("bigint")}
    )
    converged = []
    for iteration in range(max_iterations + 1):
        city_stats = stage(
            _compute_clipping_stats(remaining, num_stddevs).withColumn(
                "rounds", lit(iteration)
            )
        )
        unconverged = city_stats.filter("has_extremes")
        if iteration == max_iterations or unconverged.isEmpty():
            break
        converged.append(city_stats.filter("NOT has_extremes"))
        bounds = unconverged.select(
            *CITY, "row_count", "centre", "keep_from", "keep_to"
        )
        remaining = join_on(prices, bounds, CITY).filter(
            "y BETWEEN keep_from AND keep_to"
        )
    stat_columns = [
        "row_count",
        "kept_count",
        "rounds",
        "low_unit_price",
        "high_unit_price",
    ]
    return union_all([*converged, city_stats]).select(
        *CITY, *stat_columns, exp("centre").alias("typical_unit_price")
    )


def _compute_clipping_stats(prices: DataFrame, num_stddevs: float) -> DataFrame:
    """Compute per-city statistics and the next bounds. Moments are taken about the previous mean for precision."""
    offset = col("y") - col("centre")
    mean_offset = weighted_mean(offset)
    mean = first("centre") + mean_offset
    variance = greatest(
        weighted_mean(offset * offset) - mean_offset * mean_offset, lit(0.0)
    )
    threshold = num_stddevs * _ROUNDING_TOLERANCE_FACTOR * sqrt(variance)
    min_y, max_y = F.min("y"), F.max("y")
    has_outliers = (
        (min_y < max_y)
        & (threshold > 0)
        & ((min_y < mean - threshold) | (max_y > mean + threshold))
    )
    return prices.groupBy(*CITY).agg(
        coalesce(first("row_count"), weighted_count()).alias("row_count"),
        weighted_count().alias("kept_count"),
        F.min("unit_price").alias("low_unit_price"),
        F.max("unit_price").alias("high_unit_price"),
        mean.alias("centre"),
        greatest(min_y, mean - threshold).alias("keep_from"),
        least(max_y, mean + threshold).alias("keep_to"),
        has_outliers.alias("has_extremes"),
    )


@query
def local_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose price per square metre is an outlier for their city and property type.

    This catches rents entered as sale prices and misplaced digits. Groups with fewer than eight listings are skipped.
    """
    return find_iqr_outliers(Star.read(spark, data_dir))


@query
def iterative_price_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's plausible range of prices per square metre by iterative sigma clipping.

    One pass is not enough, because large errors inflate the standard deviation and mask smaller ones. The typical
    price is the geometric mean of the retained values.
    """
    return sigma_clip_prices(Star.read(spark, data_dir))
