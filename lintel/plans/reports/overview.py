"""Market overview reports: counts, averages and shares, and the denormalized table for dashboards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    datediff,
    desc,
    lit,
    row_number,
    try_divide,
    when,
)

from lintel.catalog import query
from lintel.functions.money import price_segment
from lintel.functions.numbers import finite_or_null
from lintel.operators.reshape import expand_grouping_sets
from lintel.schema import LOCATION_COLUMNS
from lintel.sources.star import Star, weighted_count, weighted_mean, weighted_sum
from lintel.sources.tables import Table, create_scratch_table

# End date of the period covered by the stored star schema.
MART_AS_OF = date(2023, 12, 31)

# Days-on-market bands and their inclusive upper bounds.
DAYS_ON_MARKET_BANDS = {
    "future": -1,
    "0-30": 30,
    "31-90": 90,
    "91-180": 180,
    "181-365": 365,
}
LONGEST_BAND = "366+"

_GROUPING_SETS = {
    "all": (),
    "country": ("country",),
    "type": ("property_type",),
    "country_type": ("country", "property_type"),
}


def export_wide_table(star: Star, target: Table) -> None:
    """Overwrite ``target`` with one row per fact, including the dimension attributes that dashboards filter on."""
    attributes = [
        "property_type",
        "num_rooms",
        "year_built",
        "condition",
        "energy_rating",
    ]
    wide = star.widened(LOCATION_COLUMNS, attributes, ["listing_date"])
    target.replace(
        wide.select(
            "listing_key",
            "price",
            "surface_m2",
            *LOCATION_COLUMNS,
            *attributes,
            "listing_date",
        )
    )


def rank_countries(star: Star) -> DataFrame:
    """Rank countries by listing count. The unpartitioned window processes only one row per country."""
    locations = star.totalled("location_key", listings=count("*")).joined(
        locations=["country"]
    )
    counts = locations.groupBy("country").agg(
        weighted_sum("listings").alias("listing_count")
    )
    rank_window = Window.orderBy(desc("listing_count"), asc_nulls_last("country"))
    return counts.withColumn("row_no", row_number().over(rank_window)).orderBy("row_no")


def summarize_prices_by_type(star: Star) -> DataFrame:
    """Compute the listing count and the count and mean of finite prices per property type."""
    price = finite_or_null(col("price"))
    properties = star.totalled(
        "property_key", listings=count("*"), priced=count(price), total=F.sum(price)
    )
    return (
        properties.joined(properties=["property_type"])
        .groupBy("property_type")
        .agg(
            weighted_sum("listings").alias("listing_count"),
            weighted_sum("priced").alias("priced_count"),
            try_divide(weighted_sum("total"), weighted_sum("priced")).alias(
                "avg_price"
            ),
        )
    )


def compute_segment_mix(star: Star) -> DataFrame:
    """Compute the count and share of each price segment for every grouping set of country and property type.

    Facts are counted once at the finest grain, and subtotals are rolled up from those counts.
    """
    listings = star.joined(["country"], ["property_type"]).withColumn(
        "price_segment", price_segment(col("price"))
    )
    base_counts = listings.groupBy("country", "property_type", "price_segment").agg(
        weighted_count().alias("weight")
    )
    group_keys = ["breakdown", "country", "property_type"]
    grouped = expand_grouping_sets(base_counts, "breakdown", _GROUPING_SETS).groupBy(
        *group_keys, "price_segment"
    )
    return grouped.agg(weighted_count().alias("listing_count")).withColumn(
        "share", _share_within_group(*group_keys)
    )


def summarize_days_on_market(star: Star, as_of: date) -> DataFrame:
    """Compute the listing count, share and mean days on market per property type and days-on-market band."""
    days = datediff(lit(as_of), "listing_date")
    band = coalesce(
        *(
            when(days <= max_days, name)
            for name, max_days in DAYS_ON_MARKET_BANDS.items()
        ),
        lit(LONGEST_BAND),
    )
    listings = star.joined(properties=["property_type"], dates=["listing_date"]).filter(
        "listing_date IS NOT NULL"
    )
    bands = listings.groupBy("property_type", band.alias("band")).agg(
        weighted_count().alias("listing_count"), weighted_mean(days).alias("avg_days")
    )
    return bands.select(
        "property_type",
        "band",
        "listing_count",
        _share_within_group("property_type").alias("share"),
        "avg_days",
    )


def _share_within_group(*group_keys: str) -> Column:
    return col("listing_count") / F.sum("listing_count").over(
        Window.partitionBy(*group_keys)
    )


@query
def star_join_export(
    spark: SparkSession, data_dir: str, target: Table | None = None
) -> DataFrame:
    """Export the star schema as a denormalized table with exactly one row per fact, and return the exported rows.

    A fact with no matching dimension row gets nulls. If several rows match, the most recently written one is used.
    """
    target = target or create_scratch_table(spark, "export")
    export_wide_table(Star.read(spark, data_dir), target)
    return target.read()


@query
def listings_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of listings in each country, largest first.

    This is the plain inner join that an analyst would write: facts without a location drop out, and repeated rows
    count.
    """
    return rank_countries(Star.read(spark, data_dir))


@query
def avg_price_by_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean asking price and its sample size for each property type.

    Zero and negative prices are included as stored; only null and non-finite values are excluded from the mean.
    """
    return summarize_prices_by_type(Star.read(spark, data_dir))


@query
def segment_mix_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each price segment overall, by country, by property type and by both.

    ``breakdown`` distinguishes subtotals from groups with a null key. Shares sum to 1 within each group.
    """
    return compute_segment_mix(Star.read(spark, data_dir))


@query
def days_on_market_bands(
    spark: SparkSession, data_dir: str, as_of: date = MART_AS_OF
) -> DataFrame:
    """Return the distribution of days on market for each property type.

    Days are counted up to ``as_of`` and binned into ``DAYS_ON_MARKET_BANDS``. Listings without a date are excluded.
    """
    return summarize_days_on_market(Star.read(spark, data_dir), as_of)
