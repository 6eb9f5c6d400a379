"""Data quality checks for bronze and the star schema, reported as failure counts and as failing keys and rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, explode, lit

from lintel.catalog import query
from lintel.operators.checks import (
    Check,
    Tables,
    count_failures,
    holds,
    not_null,
    find_failing_keys,
    relationship,
    unique,
    with_failed_checks,
)
from lintel.operators.reshape import explode_variants, union_all
from lintel.session import run_in_parallel
from lintel.sources.inputs import read_input
from lintel.sources.scratch import stage

AUDIT_COLUMNS = ("ingestion_timestamp", "created_at")


def build_key_checks(table: str, key: str) -> list[Check]:
    """Build the uniqueness and not-null checks for a primary key."""
    return [unique(table, key), not_null(table, key)]


def build_fact_checks(fact_table: str, dimensions: Mapping[str, str]) -> list[Check]:
    """Build primary key, foreign key and not-null price checks. ``dimensions`` maps each foreign key to its table."""
    checks = build_key_checks(fact_table, "listing_key")
    for key, dimension in dimensions.items():
        checks += [not_null(fact_table, key), relationship(fact_table, key, dimension)]
    return [*checks, not_null(fact_table, "price")]


def build_star_checks(
    bronze_table: str, fact_table: str, dimensions: Mapping[str, str]
) -> list[Check]:
    """Build the fact checks, plus primary key checks for bronze and every dimension.

    Bronze keeps all versions of a listing, so its uniqueness check reports how many listings silver must deduplicate.
    """
    tables_by_key = {"listing_id": bronze_table, **dimensions}
    primary_key_checks = [
        check
        for key, table in tables_by_key.items()
        for check in build_key_checks(table, key)
    ]
    return [*primary_key_checks, *build_fact_checks(fact_table, dimensions)]


def build_measure_checks(fact_table: str) -> list[Check]:
    """Build checks that price and surface are positive."""
    return [
        holds("price_positive", fact_table, "price", "price > 0 AND NOT isnan(price)"),
        holds("surface_positive", fact_table, "surface_m2", "surface_m2 > 0"),
    ]


MART_DIMENSIONS = {
    "location_key": "mart_locations",
    "property_key": "mart_properties",
    "time_key": "mart_dates",
}
GOLD_DIMENSIONS = {
    "location_key": "dim_location",
    "property_key": "dim_property",
    "time_key": "dim_time",
}

WAREHOUSE_CHECKS = build_star_checks("bronze", "fact_listings", GOLD_DIMENSIONS)
GOLD_FACT_CHECKS = [
    *build_fact_checks("fact_listings", GOLD_DIMENSIONS),
    *build_measure_checks("fact_listings"),
]
MART_CHECKS = build_star_checks("raw_listings", "mart_facts", MART_DIMENSIONS)
MART_FACT_CHECKS = build_fact_checks("mart_facts", MART_DIMENSIONS)
MART_ROW_RULES = [
    *(check for check in MART_FACT_CHECKS if check.kind == "not_null"),
    *build_measure_checks("mart_facts"),
]


def read_tables_for_checks(
    spark: SparkSession, data_dir: str, checks: Sequence[Check]
) -> Tables:
    """Read the input tables referenced by ``checks``."""
    table_names = [
        *(check.table for check in checks),
        *(check.parent[0] for check in checks if check.parent),
    ]
    return {
        name: read_input(spark, data_dir, name) for name in dict.fromkeys(table_names)
    }


def repeated_keys(tables: Tables, check: Check) -> DataFrame:
    """Return each duplicate key with its row count and its distinct row count, ignoring audit columns.

    Duplicates are found from the key column alone. If there are few, Spark then compares only their rows in full.
    """
    df, key = tables[check.table], check.column
    duplicate_keys = stage(
        find_failing_keys(tables, check).select(col("key").alias(key))
    )
    data_columns = [name for name in df.columns if name not in AUDIT_COLUMNS]
    distinct_df = (
        df.groupBy(*data_columns)
        .agg(count("*").alias("_copies"))
        .join(duplicate_keys, key, "left_semi")
    )
    by_key = distinct_df.groupBy(
        lit(check.table).alias("table_name"), col(key).cast("string").alias("key_value")
    )
    return by_key.agg(
        F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows")
    )


@query
def quality_suite(
    spark: SparkSession, data_dir: str, checks: Sequence[Check] = tuple(MART_CHECKS)
) -> DataFrame:
    """Count the failures of every declared check on bronze and the stored star schema.

    All checks run, even if some fail. ``unique`` counts duplicated values, while ``not_null`` and ``relationships``
    count rows. The ``check_`` queries list the failing keys and rows.
    """
    return count_failures(read_tables_for_checks(spark, data_dir, checks), checks)


@query
def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that fail a uniqueness check.

    ``distinct_rows`` is 1 for exact duplicates, which can simply be dropped, and greater for conflicting rows, which
    need manual resolution.
    """
    checks = [check for check in MART_CHECKS if check.kind == "unique"]
    tables = read_tables_for_checks(spark, data_dir, checks)
    return union_all(
        run_in_parallel(
            spark, *(partial(repeated_keys, tables, check) for check in checks)
        )
    )


@query
def check_row_rules(
    spark: SparkSession, data_dir: str, rules: Sequence[Check] = tuple(MART_ROW_RULES)
) -> DataFrame:
    """Return each fact row once per row-level rule that it violates.

    By default the keys and the price must not be null, and price and surface must be positive. An empty result means
    that all rules passed.
    """
    checked_df = with_failed_checks(
        read_tables_for_checks(spark, data_dir, rules), rules
    )
    return checked_df.select(explode("broken_checks").alias("rule_name"), "*").drop(
        "broken_checks", *AUDIT_COLUMNS
    )


@query
def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row once per foreign key that has no match in its dimension.

    An inner join would silently drop these orphaned facts. Null keys are covered by the row-level rules.
    """
    checks = [check for check in MART_FACT_CHECKS if check.parent]
    foreign_keys = explode_variants(
        {
            "is_orphan": array_contains("broken_checks", check.name),
            "column_name": lit(check.column),
            "key_value": col(check.column).cast("string"),
        }
        for check in checks
    )
    orphans_df = with_failed_checks(
        read_tables_for_checks(spark, data_dir, checks), checks
    ).filter("size(broken_checks) > 0")
    return (
        orphans_df.select(foreign_keys, "listing_key")
        .filter("is_orphan")
        .drop("is_orphan")
    )
