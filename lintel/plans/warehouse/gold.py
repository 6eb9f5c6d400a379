"""The gold layer: a fact table of listings with time, location and property dimensions.

Keys are derived from the natural key values, so the four tables can be built independently. The fact table and the
property dimension need no shuffle; the other two shuffle only partial aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayname,
    dayofmonth,
    month,
    monthname,
    quarter,
    year,
)

from lintel.catalog import query
from lintel.functions.dates import date_key, day_of_week, is_weekend
from lintel.functions.keys import surrogate_key
from lintel.functions.money import price_segment
from lintel.functions.numbers import round_cents
from lintel.operators.columns import processing_timestamp
from lintel.operators.joins import join_on
from lintel.plans.warehouse.layout import GOLD_TABLES, Warehouse
from lintel.plans.warehouse.rules import DEFAULT_AS_OF
from lintel.plans.warehouse.silver import create_silver_warehouse
from lintel.schema import CITY, COUNT_COLUMNS, FEATURE_COLUMNS, LOCATION_COLUMNS
from lintel.session import run_in_parallel
from lintel.sources.buckets import force_bucketed_scan
from lintel.sources.star import Star


def time_dimension(rows: DataFrame, date_column: str = "listing_date") -> DataFrame:
    """Return one row of calendar attributes per distinct date, sorted by date."""
    day = "listing_date"
    days = rows.select(col(date_column).cast("date").alias(day)).dropna().distinct()
    calendar = days.select(
        date_key(day).alias("time_key"),
        day,
        year(day).alias("listing_year"),
        quarter(day).alias("listing_quarter"),
        month(day).alias("listing_month"),
        monthname(day).alias("month_name"),
        dayofmonth(day).alias("day_of_month"),
        day_of_week(day).alias("day_of_week"),
        dayname(day).alias("day_name"),
        is_weekend(day).alias("is_weekend"),
    )
    return calendar.orderBy(day)


def location_dimension(silver: DataFrame) -> DataFrame:
    """Return one row per neighborhood, with its listing count and the city-level count and averages."""
    neighborhood_totals = silver.groupBy(*LOCATION_COLUMNS).agg(
        count("*").alias("listing_count_neighborhood"),
        F.sum("price").alias("price"),
        F.sum("surface_m2").alias("surface"),
    )
    return build_locations_from_totals(neighborhood_totals)


def build_locations_from_totals(neighborhood_totals: DataFrame) -> DataFrame:
    """Build the location dimension from each neighborhood's listing count and total ``price`` and ``surface``."""
    listing_count = F.sum("listing_count_neighborhood")
    city_stats = neighborhood_totals.groupBy(*CITY).agg(
        listing_count.alias("listing_count_city"),
        round_cents(F.sum("price") / listing_count).alias("avg_price_city"),
        round_cents(F.sum("surface") / listing_count).alias("avg_surface_city"),
    )
    locations = neighborhood_totals.select(
        surrogate_key(*LOCATION_COLUMNS).alias("location_key"),
        *LOCATION_COLUMNS,
        "listing_count_neighborhood",
    )
    return join_on(locations, city_stats, CITY, "left")


def property_dimension(silver: DataFrame, carrying: Sequence[str] = ()) -> DataFrame:
    """Return each listing's property attributes, followed by the pass-through silver columns in ``carrying``."""
    attributes = (
        "property_type",
        "surface_m2",
        *COUNT_COLUMNS,
        "property_age",
        *FEATURE_COLUMNS,
    )
    return silver.select(
        col("listing_id").alias("property_key"), *attributes, *carrying
    )


def fact_table(silver: DataFrame, carrying: Sequence[str] = ()) -> DataFrame:
    """Return each listing's dimension keys and measures, followed by the pass-through silver columns in ``carrying``."""
    return silver.select(
        col("listing_id").alias("listing_key"),
        surrogate_key(*LOCATION_COLUMNS).alias("location_key"),
        col("listing_id").alias("property_key"),
        date_key("listing_date").alias("time_key"),
        "price",
        "price_per_m2",
        "surface_m2",
        "days_on_market",
        price_segment(col("price")).alias("price_segment"),
        *carrying,
    )


_BUILDERS = {
    "dim_time": time_dimension,
    "dim_location": location_dimension,
    "dim_property": property_dimension,
    "fact_listings": fact_table,
}


def build_gold(
    warehouse: Warehouse,
    tables: Sequence[str] = GOLD_TABLES,
    created_at: datetime | None = None,
    before_table: Callable[[str], None] | None = None,
    publish: bool = True,
) -> None:
    """Overwrite the gold ``tables`` in parallel, all from the same snapshot of the silver table.

    The tables are visible to analysts only after the star schema is published. If ``publish`` is set and all four were
    built, this function publishes it.
    """
    silver = warehouse.table("silver").read()
    timestamp = processing_timestamp(created_at)

    def write_table(name: str) -> None:
        if before_table:
            before_table(name)
        warehouse.table(name).replace(
            _BUILDERS[name](silver).withColumn("created_at", timestamp)
        )

    with force_bucketed_scan(warehouse.spark):
        run_in_parallel(
            warehouse.spark, *(partial(write_table, name) for name in tables)
        )
    if publish and set(tables) == set(GOLD_TABLES):
        warehouse.publish_star()


def read_gold_star(warehouse: Warehouse) -> Star:
    """Read the published gold layer as a ``Star`` for use in reports and models."""
    names = ("fact_listings", "dim_location", "dim_property", "dim_time")
    return Star(*map(warehouse.star_tables().get, names))


def read_joined_star(warehouse: Warehouse) -> DataFrame:
    """Read the published fact table joined to all three dimensions."""
    dim_time, dim_location, dim_property, facts = (
        table.drop("created_at") for table in warehouse.star_tables().values()
    )
    return (
        facts.join(dim_property.drop("surface_m2"), "property_key")
        .join(dim_location, "location_key")
        .join(dim_time, "time_key")
    )


def create_gold_warehouse(
    spark: SparkSession, data_dir: str, as_of: date, tables: Sequence[str] = GOLD_TABLES
) -> Warehouse:
    """Create a warehouse with silver and the gold ``tables``, built from the bronze rows in ``data_dir``."""
    warehouse = create_silver_warehouse(spark, data_dir, as_of)
    build_gold(warehouse, tables)
    return warehouse


def _build_gold_table(
    spark: SparkSession, data_dir: str, as_of: date, name: str
) -> DataFrame:
    return (
        create_gold_warehouse(spark, data_dir, as_of, [name])
        .table(name)
        .read()
        .drop("created_at")
    )


@query
def gold_dim_time(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build and store the time dimension, and return its rows.

    It has one row per distinct listing date in silver, keyed by the date as a YYYYMMDD number. Weekdays are numbered
    from 0 for Sunday, and day and month names are English abbreviations regardless of locale.
    """
    return _build_gold_table(spark, data_dir, as_of, "dim_time")


@query
def gold_dim_location(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build and store the location dimension, and return its rows.

    A location is a country, city and neighborhood, and its surrogate key is a hash of those names. Each row also has
    city-level aggregates, rounded to two decimals, so that dashboards need not compute them from the fact table.
    """
    return _build_gold_table(spark, data_dir, as_of, "dim_location")


@query
def gold_dim_property(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build and store the property dimension, and return its rows.

    It has one row per listing, keyed by the listing id. Properties with identical attributes are not deduplicated.
    """
    return _build_gold_table(spark, data_dir, as_of, "dim_property")


@query
def gold_fact_listings(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build and store the fact table, and return its rows.

    Each silver listing produces one fact row, with foreign keys to the three dimensions, its measures, and its price
    segment from ``BUDGET`` to ``LUXURY``.
    """
    return _build_gold_table(spark, data_dir, as_of, "fact_listings")


@query
def gold_star_build(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build and store all four gold tables, and return each listing with its main attributes from all of them.

    The tables are read back from storage and joined on their keys, as in an analyst's query. Each listing appears
    once, except that listings without an id have no match in the property dimension and are dropped.
    """
    return read_joined_star(create_gold_warehouse(spark, data_dir, as_of)).select(
        "listing_key",
        "price",
        "price_per_m2",
        "price_segment",
        "days_on_market",
        *LOCATION_COLUMNS,
        "listing_count_city",
        "avg_price_city",
        "property_type",
        "num_rooms",
        "energy_rating",
        "listing_date",
        "day_name",
        "is_weekend",
    )
