"""Price reports by location and over time.

Only facts with a finite price and a surface above zero are included; the unit price is price divided by surface. All
medians are exact and no values are rounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    expr,
    first,
    lit,
    log,
    trunc,
    try_divide,
    unix_date,
    when,
)

from lintel.catalog import query
from lintel.functions.dates import month_number
from lintel.operators.dedup import top_per_key
from lintel.operators.quantiles import quantiles, rollup_quantiles, with_quantiles
from lintel.operators.skew import fits_one_task
from lintel.schema import CITY, FEATURE_COLUMNS, LOCATION_COLUMNS
from lintel.sources.scratch import stage
from lintel.sources.star import Star, weighted_count, weighted_sum

GEO_LEVELS = {
    "total": (),
    "country": ("country",),
    "city": CITY,
    "neighborhood": LOCATION_COLUMNS,
}


def compute_geographic_rollup(star: Star) -> DataFrame:
    """Compute the listing count, mean price, median price and median unit price at each level of ``GEO_LEVELS``.

    The facts are scanned twice: once for a histogram of both measures, and once for the values around the medians.
    """
    measures = ("price", "unit_price")
    unpivoted = (
        star.priced()
        .joined(LOCATION_COLUMNS)
        .unpivot([*LOCATION_COLUMNS, "weight"], measures, "measure", "value")
    )
    levels = {level: (*keys, "measure") for level, keys in GEO_LEVELS.items()}
    stats = rollup_quantiles(
        unpivoted, "geo_level", levels, col("value"), {"median": 0.5}, "weight"
    )

    def pivot_stat(measure: str, stat_expr: str) -> Column:
        return F.max(when(col("measure") == measure, expr(stat_expr)))

    return stats.groupBy("geo_level", *LOCATION_COLUMNS).agg(
        pivot_stat("price", "value_count").alias("listing_count"),
        pivot_stat("price", "value_sum / value_count").alias("avg_price"),
        *(
            pivot_stat(measure, "median").alias(f"median_{measure}")
            for measure in measures
        ),
    )


def compute_monthly_trend(star: Star) -> DataFrame:
    """Compute the median unit price per city and month, with month-over-month and year-over-year ratios."""
    listings = _join_city_and_date(star).withColumn(
        "month_start", trunc("listing_date", "month")
    )
    window = Window.partitionBy(*CITY).orderBy(month_number("month_start"))

    def compute_ratio(lag_months: int) -> Column:
        lagged_median = F.max("median_unit_price").over(
            window.rangeBetween(-lag_months, -lag_months)
        )
        return try_divide("median_unit_price", lagged_median)

    medians = _compute_median_unit_prices(
        listings, [*CITY, "month_start"], fits_one_task(star.facts)
    )
    return medians.withColumns(
        {"month_ratio": compute_ratio(1), "year_ratio": compute_ratio(12)}
    )


def compute_rolling_unit_price(star: Star, window_days: int = 90) -> DataFrame:
    """Compute the daily count and the rolling count and unit price for each city and day with listings.

    The window covers the last ``window_days`` days of daily totals, so it holds at most one row per day regardless of
    the city's size.
    """
    daily = (
        _join_city_and_date(star)
        .groupBy(*CITY, "listing_date")
        .agg(
            weighted_count().alias("day_count"),
            weighted_sum("price").alias("price"),
            weighted_sum("surface_m2").alias("surface"),
        )
    )
    window = (
        Window.partitionBy(*CITY)
        .orderBy(unix_date("listing_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily.select(
        *CITY,
        "listing_date",
        "day_count",
        F.sum("day_count").over(window).alias("window_count"),
        (F.sum("price").over(window) / F.sum("surface").over(window)).alias(
            "window_unit_price"
        ),
    )


def rank_neighborhoods_by_price(
    star: Star, n: int = 3, min_listings: int = 5
) -> DataFrame:
    """Return each city's ``n`` most expensive named neighborhoods with at least ``min_listings`` listings."""
    medians = _compute_median_unit_prices(
        star.priced().joined(LOCATION_COLUMNS).dropna(subset=LOCATION_COLUMNS),
        LOCATION_COLUMNS,
        fits_one_task(star.facts),
    )
    eligible = medians.filter(col("listing_count") >= min_listings)
    ranked = top_per_key(
        eligible, CITY, [desc("median_unit_price"), "neighborhood"], n, "rank_no"
    )
    return ranked.select(
        *CITY, "rank_no", "neighborhood", "listing_count", "median_unit_price"
    )


def compute_feature_premiums(star: Star, min_peers: int = 3) -> DataFrame:
    """Compute, per feature value, the median ratio of unit price to the median for the same location and type."""
    peer_keys = ["location_key", "property_type"]
    joined = (
        star.priced()
        .joined(properties=["property_type", *FEATURE_COLUMNS])
        .dropna(subset=peer_keys)
    )
    prices = stage(joined.select(*peer_keys, *FEATURE_COLUMNS, "unit_price", "weight"))
    is_small = fits_one_task(prices)
    with_peer_median = with_quantiles(
        prices,
        peer_keys,
        col("unit_price"),
        {"peer_median": 0.5},
        "weight",
        is_small=is_small,
    )
    ratio = try_divide("unit_price", "peer_median")
    ratios = with_peer_median.filter(col("value_count") >= min_peers).withColumn(
        "ratio", ratio
    )
    feature_keys = ["feature", "feature_value"]
    unpivoted = ratios.unpivot(
        ["ratio", "weight"], list(FEATURE_COLUMNS), *feature_keys
    )
    median = {"median_ratio": 0.5}
    return quantiles(
        unpivoted,
        feature_keys,
        col("ratio"),
        median,
        "weight",
        "listing_count",
        is_small=is_small,
    )


def price_index(star: Star, num_iterations: int = 5) -> DataFrame:
    """Compute a quarterly price index per country, with its earliest quarter as the base of 100.

    Log unit price is modeled as the sum of a location effect and a quarter effect. The two are estimated alternately
    from the medians of the residuals (Tukey's median polish), and the index uses only the quarter effect.
    """
    joined = (
        star.priced()
        .joined(["country"], dates=["listing_date"])
        .dropna(subset=["country", "listing_date"])
    )
    quarter_start = trunc("listing_date", "quarter").alias("quarter_start")
    prices = stage(
        joined.select(
            "country",
            "location_key",
            quarter_start,
            log("unit_price").alias("y"),
            "weight",
        )
    )
    location_keys = ["country", "location_key"]
    quarter_keys = ["country", "quarter_start"]
    residual = expr("y - effect")
    median = {"effect": 0.5}
    is_small = fits_one_task(prices)

    # Re-sort a small table for each step in a single plan. For a large one, join the effects back to avoid shuffling it.
    adjusted = prices.withColumn("effect", lit(0.0))
    for keys in [*(location_keys, quarter_keys) * (num_iterations - 1), location_keys]:
        if is_small:
            adjusted = with_quantiles(
                adjusted, keys, residual, median, "weight", is_small=True
            )
        else:
            adjusted = prices.join(
                stage(quantiles(adjusted, keys, residual, median, "weight")), keys
            )

    effects = quantiles(
        adjusted,
        quarter_keys,
        residual,
        median,
        "weight",
        "listing_count",
        is_small=is_small,
    )
    base_effect = first("effect").over(
        Window.partitionBy("country").orderBy("quarter_start")
    )
    return effects.withColumn(
        "price_index", 100 * exp(col("effect") - base_effect)
    ).drop("effect")


def _join_city_and_date(star: Star) -> DataFrame:
    return (
        star.priced()
        .joined(CITY, dates=["listing_date"])
        .filter("listing_date IS NOT NULL")
    )


def _compute_median_unit_prices(
    df: DataFrame, keys: Sequence[str], is_small: bool
) -> DataFrame:
    median = {"median_unit_price": 0.5}
    return quantiles(
        df,
        keys,
        col("unit_price"),
        median,
        "weight",
        "listing_count",
        is_small=is_small,
    )


@query
def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and mean and median prices for the whole market and for each country, city and neighborhood.

    One table serves every drill-down level of a dashboard. ``geo_level`` distinguishes subtotals from locations with a
    null name.
    """
    return compute_geographic_rollup(Star.read(spark, data_dir))


@query
def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's monthly median price per square metre, with month-over-month and year-over-year ratios.

    A ratio is null if the city had no listings in the exact comparison month.
    """
    return compute_monthly_trend(Star.read(spark, data_dir))


@query
def rolling_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's daily count of new listings, with the 90-day rolling count and price per square metre.

    The unit price is total price divided by total surface. The window spans calendar days, with or without listings.
    """
    return compute_rolling_unit_price(Star.read(spark, data_dir))


@query
def top_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top three neighborhoods by median price per square metre.

    A neighborhood needs at least five listings to qualify, so that one expensive property cannot skew the ranking.
    """
    return rank_neighborhoods_by_price(Star.read(spark, data_dir))


@query
def feature_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price premium for each value of condition, heating, parking and energy rating.

    A ``median_ratio`` of 1.1 means ten percent more per square metre. Listings are compared with peers of the same
    location and property type, which controls for the effect of location.
    """
    return compute_feature_premiums(Star.read(spark, data_dir))


@query
def location_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a quarterly price index per country that is robust to outliers and changes in the location mix.

    A plain median rises whenever more properties are listed in expensive locations. This index rises only if prices
    rise within locations.
    """
    return price_index(Star.read(spark, data_dir))
