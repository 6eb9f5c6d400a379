"""Estimate a listing's price from the most similar recent listings in the same location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size, unix_date, when

from lintel.catalog import query
from lintel.functions.numbers import array_median
from lintel.operators.nearest import with_nearest_earlier
from lintel.sources.scratch import stage
from lintel.sources.star import Star, with_unit_price

_MARKET_KEYS = ["location_key", "property_type", "num_rooms"]


def value_by_comparables(star: Star, k: int = 5, lookback_days: int = 365) -> DataFrame:
    """Find up to ``k`` comparables per listing and estimate its price from their median price per square metre."""
    joined = star.unambiguous(
        properties=["property_type", "num_rooms"], dates=["listing_date"]
    )
    with_day = (
        with_unit_price(joined)
        .withColumn("day", unix_date("listing_date"))
        .filter("day IS NOT NULL")
    )
    listings = stage(
        with_day.select("listing_key", *_MARKET_KEYS, "surface_m2", "day", "unit_price")
    )
    with_comparables = with_nearest_earlier(
        listings,
        _MARKET_KEYS,
        "surface_m2",
        "day",
        ["listing_key", "unit_price"],
        k,
        lookback_days,
    )
    return with_comparables.select(
        "listing_key",
        size("nearest").alias("comparable_count"),
        when(size("nearest") > 0, array_join("nearest.listing_key", ",")).alias(
            "comparable_keys"
        ),
        (col("surface_m2") * array_median(col("nearest.unit_price"))).alias(
            "estimated_price"
        ),
    )


@query
def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listing's price from the five listings of the preceding year that are closest in surface area.

    Comparables must have the same location, property type and room count. Only earlier listings are used, so the
    estimate is point-in-time correct. Listings whose key is ambiguous in the star schema are excluded.
    """
    return value_by_comparables(Star.read(spark, data_dir))
