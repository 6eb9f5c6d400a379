"""Standalone queries for each silver cleaning step and its alternatives, for inspecting their effect on bronze."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    isnotnull,
    when,
)

from lintel.catalog import query
from lintel.functions.dates import ANY_TIME, parse_date
from lintel.functions.money import parse_money
from lintel.functions.numbers import positive_or_null
from lintel.operators.local_medians import GroupingLevel, fill_from_local_medians
from lintel.plans.warehouse.rules import (
    ALL_DATE_FORMATS,
    DEFAULT_AS_OF,
    TYPED_COLUMNS,
    SilverRules,
    parse_typed_columns,
    standardize,
)
from lintel.plans.warehouse.silver import (
    impute_listings,
    first_versions,
    latest_versions,
    typed_listings,
)
from lintel.schema import CATEGORY_COLUMNS
from lintel.sources.inputs import read_input
from lintel.sources.scratch import stage

# Grouping levels for imputing surface and price, most specific first, with minimum sample sizes for a reliable median.
LOCAL_MEDIAN_LEVELS = (
    GroupingLevel("city_type", ("city", "property_type"), 5),
    GroupingLevel("city", ("city",), 5),
    GroupingLevel("global"),
)


def with_normalized_dates(
    df: DataFrame, source_column: str, date_formats: Sequence[str] = ALL_DATE_FORMATS
) -> DataFrame:
    """Add ``listing_date`` parsed with the first matching format, plus ``matched_format`` and an ``ambiguous`` flag.

    A date is ambiguous if another format also matches and yields a different date, as with 03/04/2025.
    """
    parsed_columns = {
        date_format: f"_as_{i}" for i, date_format in enumerate(date_formats)
    }
    parsed_df = df.withColumns(
        {
            name: parse_date(col(source_column), fmt, ANY_TIME)
            for fmt, name in parsed_columns.items()
        }
    )
    candidate_dates = array(*parsed_columns.values())
    return parsed_df.select(
        *df.columns,
        coalesce(*parsed_columns.values()).alias("listing_date"),
        coalesce(
            *(when(isnotnull(name), fmt) for fmt, name in parsed_columns.items())
        ).alias("matched_format"),
        (~array_min(candidate_dates).eqNullSafe(array_max(candidate_dates))).alias(
            "ambiguous"
        ),
    )


@query
def dedup_latest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings, keeping the most recently ingested version of each.

    IDs are compared without normalization, and rows with a null ID are treated as a single listing. Ties on ingestion
    timestamp are broken by the raw attribute values, so the result is deterministic.
    """
    return latest_versions(read_input(spark, data_dir, "raw_listings"))


@query
def dedup_first_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings, keeping the earliest ingested version of each and counting the rows removed.

    Use this instead of keeping the latest version to analyze original asking prices.
    """
    return first_versions(read_input(spark, data_dir, "raw_listings"))


@query
def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the categorical and location columns of every bronze row.

    Values are trimmed and blanks become null. Locations are converted to title case, categories to lower case and
    energy ratings to upper case. ``apt`` is expanded to ``apartment``, and parking values map to ``YES`` or ``NO``.
    """
    bronze = read_input(spark, data_dir, "raw_listings")
    return standardize(
        bronze.select("listing_id", *CATEGORY_COLUMNS, "ingestion_timestamp")
    )


@query
def convert_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric, price and date columns of every bronze row.

    Unparseable values become null instead of failing the job. Counts are rounded to integers, prices are stripped of
    uppercase letters, spaces and commas, and dates must be valid calendar dates in one of the ``DATE_FORMATS``.
    """
    bronze = read_input(spark, data_dir, "raw_listings")
    return parse_typed_columns(
        bronze.select("listing_id", *TYPED_COLUMNS, "ingestion_timestamp")
    )


@query
def parse_price_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each bronze price into amount and currency, recovering prices that the default parser rejects.

    ``status`` distinguishes ``missing`` prices from ``invalid`` ones, such as ``POA`` or ``250K``.
    """
    prices_df = read_input(spark, data_dir, "raw_listings").select(
        "listing_id", col("price").alias("raw_price")
    )
    return prices_df.withColumns(parse_money(col("raw_price"))._asdict())


@query
def normalize_listing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each bronze date using all known formats, flagging those with an ambiguous day and month order.

    The first format in ``ALL_DATE_FORMATS`` that yields a valid date is used and recorded in ``matched_format``.
    """
    dates_df = read_input(spark, data_dir, "raw_listings").select(
        "listing_id", col("listing_date").alias("raw_date")
    )
    return with_normalized_dates(dates_df, "raw_date")


@query
def impute_numeric_median(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Impute missing numeric values with exact medians and missing listing dates with the as-of date.

    Medians are computed over the latest version of every listing, including outliers, and are not rounded. Median
    imputation retains incomplete listings without shifting the centre of the distribution.
    """
    bronze = read_input(spark, data_dir, "raw_listings")
    return impute_listings(bronze, SilverRules(as_of), TYPED_COLUMNS).drop(
        "ingestion_timestamp"
    )


@query
def impute_mode_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical values with the city mode, falling back to the global mode and then a constant.

    Each column is imputed independently, using only observed values. Neighborhoods are never imputed from another
    city, and missing parking defaults to ``NO``.
    """
    bronze = read_input(spark, data_dir, "raw_listings")
    return impute_listings(bronze, SilverRules(DEFAULT_AS_OF), CATEGORY_COLUMNS).drop(
        "ingestion_timestamp"
    )


@query
def impute_local_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute surface and price with the median by city and property type, where the sample is large enough.

    Zero and negative values are treated as missing. The ``LOCAL_MEDIAN_LEVELS`` are tried in order, and
    ``surface_source`` and ``price_source`` record which level supplied the value.
    """
    source_columns = {"surface_m2": "surface_source", "price": "price_source"}
    bronze = read_input(spark, data_dir, "raw_listings")
    typed_df = stage(
        typed_listings(
            bronze,
            SilverRules(DEFAULT_AS_OF),
            ["city", "property_type", *source_columns],
        )
    )
    cleaned_df = typed_df.withColumns(
        {name: positive_or_null(col(name)) for name in source_columns}
    )
    imputed_df = fill_from_local_medians(
        cleaned_df, source_columns, LOCAL_MEDIAN_LEVELS
    )
    return imputed_df.select(
        "listing_id", "surface_m2", "surface_source", "price", "price_source"
    )
