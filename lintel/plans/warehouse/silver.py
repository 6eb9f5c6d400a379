"""Silver layer: one cleaned, imputed and validated row per listing.

Bronze is shuffled once, for deduplication. The cleaned rows are staged, then scanned once to compute imputation
statistics and again to impute and filter. The output table reuses that shuffle's partitions as its buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    lit,
    month,
    quarter,
    try_divide,
    year,
)

from lintel.catalog import query
from lintel.functions.numbers import round_cents
from lintel.operators.bounds import violated_bounds, within_bounds
from lintel.operators.columns import processing_timestamp
from lintel.operators.dedup import keep_earliest, keep_latest
from lintel.operators.packing import pack_texts, unpack_texts
from lintel.plans.warehouse.layout import Warehouse
from lintel.plans.warehouse.rules import DEFAULT_AS_OF, TYPED_COLUMNS, SilverRules
from lintel.schema import ATTRIBUTE_COLUMNS, COUNT_COLUMNS, TEXT_COLUMNS
from lintel.sources.buckets import force_bucketed_scan, stage_in_buckets
from lintel.sources.inputs import read_input
from lintel.sources.scratch import scratch_scope, stage


def get_tie_breakers(columns: Sequence[str]) -> Sequence[str]:
    """Return the attributes needed to resolve ``columns`` among versions with the same ingestion timestamp.

    Tied versions are compared left to right, so attributes after the last requested column cannot affect the result
    and do not need to be read or shuffled.
    """
    positions = [
        position
        for position, name in enumerate(ATTRIBUTE_COLUMNS, 1)
        if name in columns
    ]
    return ATTRIBUTE_COLUMNS[: max(positions, default=0)]


def latest_versions(
    bronze: DataFrame,
    columns: Sequence[str] = ATTRIBUTE_COLUMNS,
    pick: Callable[[DataFrame, Sequence[str], str], DataFrame] = keep_latest,
) -> DataFrame:
    """Return the ID, ``columns`` and ingestion timestamp of the latest record for each listing.

    Pass ``pick`` to replace ``keep_latest`` when the output needs specific partitioning. Any columns it adds are kept.
    """
    candidates_df = _contenders(bronze, columns)
    # Packed strings take precedence in tie-breaking, so pack only those before the first non-string column.
    string_columns = [
        name
        for name, _ in takewhile(
            lambda field: field[1] == "string", candidates_df.dtypes[1:-1]
        )
    ]
    packed_df = pack_texts(candidates_df, string_columns)
    latest_df = pick(packed_df, ["listing_id"], "ingestion_timestamp")
    added_columns = (
        name for name in latest_df.columns if name not in packed_df.columns
    )
    return unpack_texts(latest_df, string_columns).select(
        "listing_id", *columns, "ingestion_timestamp", *added_columns
    )


def first_versions(
    bronze: DataFrame, columns: Sequence[str] = ATTRIBUTE_COLUMNS
) -> DataFrame:
    """Return each listing's earliest record: ID, ``columns``, ingestion timestamp and count of duplicates removed."""
    earliest_df = keep_earliest(
        _contenders(bronze, columns), ["listing_id"], "ingestion_timestamp"
    )
    return earliest_df.select(
        "listing_id", *columns, "ingestion_timestamp", "removed_rows"
    )


def _contenders(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    return bronze.select(
        "listing_id",
        *dict.fromkeys([*get_tie_breakers(columns), *columns]),
        "ingestion_timestamp",
    )


def typed_listings(
    bronze: DataFrame, rules: SilverRules, columns: Sequence[str] = ATTRIBUTE_COLUMNS
) -> DataFrame:
    """Deduplicate and clean listings without imputing nulls. Return the ID, ``columns`` and ingestion timestamp."""
    deduplicate = first_versions if rules.keep_first_version else latest_versions
    return rules.clean(deduplicate(bronze, columns).drop("removed_rows"))


def impute_listings(
    bronze: DataFrame,
    rules: SilverRules,
    columns: Sequence[str] = ATTRIBUTE_COLUMNS,
    source_suffix: str | None = None,
    store: Callable[[DataFrame], DataFrame] = stage,
) -> DataFrame:
    """Impute nulls in the output of ``typed_listings``. Outliers are retained and included in the statistics."""
    imputer = rules.imputer.only(
        [name for name in columns if name in ATTRIBUTE_COLUMNS]
    )
    typed_df = store(
        typed_listings(bronze, rules, list(dict.fromkeys([*columns, *imputer.columns])))
    )
    return imputer.fill(typed_df, imputer.fit(typed_df), source_suffix)


def select_valid_listings(
    bronze: DataFrame,
    rules: SilverRules,
    category_columns: Sequence[str],
    source_suffix: str | None = None,
) -> DataFrame:
    """Return silver listings with unrounded measures, for jobs that need only the given ``category_columns``."""
    imputed_df = impute_listings(
        bronze, rules, [*category_columns, *TYPED_COLUMNS], source_suffix
    )
    return imputed_df.filter(within_bounds(rules.bounds))


def with_metrics(
    imputed_df: DataFrame, as_of: date, *extra_columns: Column
) -> DataFrame:
    """Select the silver columns, deriving metrics before surface area and counts are rounded to integers."""
    rounded_columns = {
        name: F.round(name).try_cast("int").alias(name)
        for name in ("surface_m2", *COUNT_COLUMNS)
    }
    return imputed_df.select(
        *(rounded_columns.get(name, name) for name in TEXT_COLUMNS),
        year("listing_date").alias("listing_year"),
        month("listing_date").alias("listing_month"),
        quarter("listing_date").alias("listing_quarter"),
        round_cents(try_divide("price", "surface_m2")).alias("price_per_m2"),
        (as_of.year - col("year_built")).alias("property_age"),
        datediff(lit(as_of), "listing_date").alias("days_on_market"),
        "ingestion_timestamp",
        *extra_columns,
    )


def filter_within_bounds(imputed_df: DataFrame, rules: SilverRules) -> DataFrame:
    """Keep the imputed listings that are within all bounds and add the silver metrics."""
    return with_metrics(imputed_df.filter(within_bounds(rules.bounds)), rules.as_of)


def find_outlier_listings(imputed_df: DataFrame, rules: SilverRules) -> DataFrame:
    """Return the imputed listings excluded from silver, with their out-of-bounds columns listed in ``reasons``."""
    return imputed_df.filter(~within_bounds(rules.bounds)).select(
        "listing_id",
        *rules.bounds,
        violated_bounds(rules.bounds).alias("reasons"),
        coalesce(col("year_built") > rules.as_of.year, lit(False)).alias(
            "negative_age"
        ),
    )


def transform_to_silver(bronze: DataFrame, rules: SilverRules) -> DataFrame:
    """Transform bronze records into silver rows."""
    return filter_within_bounds(impute_listings(bronze, rules), rules)


def build_silver(
    warehouse: Warehouse,
    bronze: DataFrame,
    rules: SilverRules,
    *,
    processed_at: datetime | None = None,
    keep_outliers: bool = False,
) -> None:
    """Overwrite the silver table and, if ``keep_outliers`` is set, the outliers table."""
    with scratch_scope(), force_bucketed_scan(warehouse.spark):
        imputed_df = impute_listings(
            bronze, rules, store=partial(stage_in_buckets, column="listing_id")
        )
        if keep_outliers:
            warehouse.table("outliers").replace(
                find_outlier_listings(imputed_df, rules)
            )
        silver_df = filter_within_bounds(imputed_df, rules).withColumn(
            "processed_at", processing_timestamp(processed_at)
        )
        warehouse.table("silver").replace(
            silver_df, notes={"as_of": rules.as_of.isoformat()}
        )


def quarantine_outliers(
    warehouse: Warehouse, bronze: DataFrame, rules: SilverRules
) -> None:
    """Overwrite the outliers table without building silver."""
    with scratch_scope():
        imputed_df = impute_listings(bronze, rules, TYPED_COLUMNS)
        warehouse.table("outliers").replace(find_outlier_listings(imputed_df, rules))


def create_silver_warehouse(
    spark: SparkSession, data_dir: str, as_of: date
) -> Warehouse:
    """Create a temporary warehouse and build its silver table from the bronze data in ``data_dir``."""
    warehouse = Warehouse.in_scratch(spark)
    build_silver(
        warehouse, read_input(spark, data_dir, "raw_listings"), SilverRules(as_of)
    )
    return warehouse


@query
def silver_listings(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build and write the silver table, and return its rows.

    The latest version of each listing is standardized, parsed and imputed. Listings within all bounds are kept and
    enriched with price per square metre, plus property age and days on market relative to ``as_of``.
    """
    return (
        create_silver_warehouse(spark, data_dir, as_of)
        .table("silver")
        .read()
        .drop("processed_at")
    )


@query
def outlier_flags(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Quarantine and return the outlier listings, with every rule they violate.

    The result is the exact complement of silver. Values appear as they were validated: imputed but not rounded.
    ``negative_age`` flags a ``year_built`` later than the as-of year.
    """
    warehouse = Warehouse.in_scratch(spark)
    quarantine_outliers(
        warehouse, read_input(spark, data_dir, "raw_listings"), SilverRules(as_of)
    )
    return warehouse.table("outliers").read()
