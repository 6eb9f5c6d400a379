"""Profiling and lineage reports: the contents of each layer, the source of each value and the outcome of each row."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    row_number,
    struct,
    when,
)

from lintel.catalog import query
from lintel.functions.money import parse_price, price_segment
from lintel.functions.text import trim_to_null
from lintel.operators.bounds import within_bounds
from lintel.operators.impute import GROUP_MODE
from lintel.operators.profile import profile_columns
from lintel.operators.reshape import explode_variants, repeat_rows
from lintel.plans.quality.suite import MART_CHECKS, read_tables_for_checks
from lintel.plans.warehouse.rules import DEFAULT_AS_OF, TYPED_COLUMNS, SilverRules
from lintel.plans.warehouse.silver import (
    impute_listings,
    select_valid_listings,
    typed_listings,
)
from lintel.schema import ATTRIBUTE_COLUMNS, LOCATION_COLUMNS
from lintel.sources.inputs import read_input
from lintel.sources.tables import create_scratch_table

_CITY_MODE = "city_mode"


def get_latest_rows(df: DataFrame, layer: str, n: int = 10) -> DataFrame:
    """Return the ``n`` most recently ingested rows of a layer, numbered in a deterministic order."""
    preview_columns = ["listing_id", "property_type", *LOCATION_COLUMNS]
    sort_order = [desc("ingestion_timestamp"), *map(asc_nulls_last, preview_columns)]
    latest_df = (
        df.select(*preview_columns, "ingestion_timestamp")
        .orderBy(*sort_order)
        .limit(n)
        .withColumn("layer", lit(layer))
    )
    row_no = row_number().over(Window.partitionBy("layer").orderBy(*sort_order))
    return latest_df.select(
        "layer", row_no.alias("row_no"), *preview_columns, "ingestion_timestamp"
    )


def count_value_sources(bronze: DataFrame, rules: SilverRules) -> DataFrame:
    """Count listings by column and value source, along with how many of them reach silver."""
    imputed_df = impute_listings(bronze, rules, source_suffix="_source")
    sources = (col(f"{name}_source").alias(name) for name in ATTRIBUTE_COLUMNS)
    source_counts = imputed_df.groupBy(
        within_bounds(rules.bounds).alias("kept"), *sources
    ).count()
    unpivoted_df = source_counts.unpivot(
        ["kept", "count"], list(ATTRIBUTE_COLUMNS), "column_name", "source"
    )
    return (
        unpivoted_df.replace(GROUP_MODE, _CITY_MODE, "source")
        .groupBy("column_name", "source")
        .agg(
            F.sum("count").alias("listing_count"),
            expr("sum(IF(kept, count, 0)) AS kept_count"),
        )
    )


def fill_values(bronze: DataFrame, rules: SilverRules) -> DataFrame:
    """Return every median and mode used for imputation in silver, as ``text_value`` or ``number_value``."""
    fitted_values = rules.imputer.fit(typed_listings(bronze, rules))
    values_df = rules.imputer.tabulate(bronze.sparkSession, fitted_values).replace(
        GROUP_MODE, _CITY_MODE, "source"
    )
    return values_df.withColumnsRenamed(
        {"group_value": "city", "text": "text_value", "number": "number_value"}
    )


def count_unparseable_patterns(bronze: DataFrame, rules: SilverRules) -> DataFrame:
    """Count the non-blank values that cleaning converts to null, by column and ``pattern``."""
    columns = [*TYPED_COLUMNS, "parking"]
    typed_df = rules.clean(bronze.select(*columns, struct(*columns).alias("texts")))
    unparseable_df = typed_df.select(
        *(
            when(isnull(name), trim_to_null(f"texts.{name}")).alias(name)
            for name in columns
        )
    )
    unpivoted_df = unparseable_df.select(
        explode_variants(
            {"column_name": lit(name), "text": col(name)} for name in columns
        )
    )
    pattern = regexp_replace(regexp_replace("text", "[0-9]+", "9"), r"\p{L}+", "a")
    by_pattern = unpivoted_df.filter("text IS NOT NULL").groupBy(
        "column_name", pattern.alias("pattern")
    )
    return by_pattern.agg(count("*").alias("row_count"), F.min("text").alias("example"))


def trace_price_lineage(bronze: DataFrame, rules: SilverRules) -> DataFrame:
    """Return every bronze row with its raw, parsed and fact table price, and its outcome in ``fate``.

    The outcome is ``superseded`` by another version, ``rejected`` as out of bounds, ``imputed`` or ``carried``.
    Superseded rows are the multiset difference between bronze and the retained versions, computed from counts to
    avoid ranking all rows of each id.
    """
    key_columns = ["listing_id", "ingestion_timestamp", "raw_price"]
    bronze = bronze.withColumn("raw_price", col("price"))
    latest_df = impute_listings(bronze, rules, [*TYPED_COLUMNS, "raw_price"])
    signed_counts = bronze.select(*key_columns, lit(1).alias("times")).union(
        latest_df.select(*key_columns, lit(-1))
    )
    superseded_df = repeat_rows(
        signed_counts.groupBy(*key_columns).agg(F.sum("times").alias("times")), "times"
    )

    parsed = parse_price(col("raw_price")).alias("parsed_price")
    outcome = (
        when(isnull("fact_price"), "rejected")
        .when(isnull("parsed_price"), "imputed")
        .otherwise("carried")
    )
    segment = when(isnotnull("fact_price"), price_segment(col("fact_price")))
    prices = latest_df.select(
        *key_columns,
        parsed,
        when(within_bounds(rules.bounds), col("price")).alias("fact_price"),
    )
    latest_lineage = prices.select(
        *key_columns,
        "parsed_price",
        outcome.alias("fate"),
        "fact_price",
        segment.alias("price_segment"),
    )
    superseded_lineage = superseded_df.select(
        *key_columns, parsed, lit("superseded").alias("fate")
    )
    return latest_lineage.unionByName(superseded_lineage, allowMissingColumns=True)


@query
def layer_preview(
    spark: SparkSession, data_dir: str, n: int = 10, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Preview the latest bronze and silver rows, for debugging a run.

    Returns the ``n`` most recently ingested rows as they appear in each layer, so that raw and cleaned values can be
    compared.
    """
    bronze = read_input(spark, data_dir, "raw_listings")
    silver = select_valid_listings(
        bronze, SilverRules(as_of), ["property_type", *LOCATION_COLUMNS]
    )
    return get_latest_rows(bronze, "bronze", n).union(
        get_latest_rows(silver, "silver", n)
    )


@query
def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of bronze and the stored star schema, then save and return the result.

    The profile has exact row, null and distinct counts. For string columns it adds the blank count, the maximum length
    and the most frequent value, which helps to spot placeholders.
    """
    catalog = create_scratch_table(spark, "catalog")
    catalog.replace(
        profile_columns(read_tables_for_checks(spark, data_dir, MART_CHECKS))
    )
    return catalog.read()


@query
def imputation_report(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report how many values of each silver column were delivered, and how many were imputed by each rule.

    A source is ``given``, ``median``, ``city_mode``, ``global_mode``, ``constant`` or ``none``. Analyses should not
    rely on a column that is mostly imputed.
    """
    return count_value_sources(
        read_input(spark, data_dir, "raw_listings"), SilverRules(as_of)
    )


@query
def silver_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputation values used in silver: medians, global modes and per-city modes.

    Imputed values cause spikes in a distribution, and this table distinguishes those from real ones. Among the city
    modes, a null city represents the listings without a city.
    """
    return fill_values(
        read_input(spark, data_dir, "raw_listings"), SilverRules(DEFAULT_AS_OF)
    )


@query
def unreadable_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the value formats that fail to parse, with the number of bronze rows affected by each.

    In a pattern, ``9`` stands for a run of digits and ``a`` for a run of letters, so ``85 m2`` is ``9 a9``. The
    highest counts show which parsing rule to add next, or what to ask a supplier to fix.
    """
    return count_unparseable_patterns(
        read_input(spark, data_dir, "raw_listings"), SilverRules(DEFAULT_AS_OF)
    )


@query
def price_lineage_trace(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Trace every price from bronze to the fact table, so that a disputed value can be explained.

    Every bronze row appears once. Rows whose ``fate`` is ``carried`` or ``imputed`` make up the fact table.
    """
    return trace_price_lineage(
        read_input(spark, data_dir, "raw_listings"), SilverRules(as_of)
    )
