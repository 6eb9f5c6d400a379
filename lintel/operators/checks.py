"""Declarative data quality checks: uniqueness, referential integrity, and row-level conditions such as not-null."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from lintel.operators.joins import join_on
from lintel.operators.reshape import explode_variants, union_all
from lintel.session import run_in_parallel
from lintel.sources.scratch import stage

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check:
    """A data quality check on one column. Build it with ``unique``, ``not_null``, ``relationship`` or ``holds``."""

    name: str
    kind: str
    table: str
    column: str
    condition: str | None = None
    parent: tuple[str, str] | None = None


class ChecksFailed(Exception):
    """Raised when failed checks should abort a job."""

    def __init__(self, names: Sequence[str]):
        super().__init__(f"Failed checks: {', '.join(names)}")
        self.names = list(names)


def unique(table: str, column: str) -> Check:
    """Build a check that the column has no duplicate non-null values."""
    return Check(f"{column}_unique", "unique", table, column)


def not_null(table: str, column: str) -> Check:
    """Build a check that the column has no nulls. Empty strings and NaN pass."""
    return Check(
        f"{column}_not_null",
        "not_null",
        table,
        column,
        condition=f"`{column}` IS NOT NULL",
    )


def relationship(
    table: str, column: str, parent: str, parent_column: str | None = None
) -> Check:
    """Build a check that every non-null value exists in the parent table. ``parent_column`` defaults to ``column``."""
    return Check(
        f"{column}_relationships",
        "relationships",
        table,
        column,
        parent=(parent, parent_column or column),
    )


def holds(name: str, table: str, column: str, condition: str) -> Check:
    """Build a check that a SQL condition is not false for any row. As in a CHECK constraint, a null result passes."""
    return Check(name, name, table, column, condition=condition)


def parse_checks(toml: str) -> list[Check]:
    """Parse checks from a TOML string. Each table names one of the four builders above and holds its arguments."""
    builders = {
        builder.__name__: builder for builder in (unique, not_null, relationship, holds)
    }
    config = tomllib.loads(toml)
    if unknown := set(config) - set(builders):
        raise ValueError(f"Unknown kinds of check: {', '.join(sorted(unknown))}")
    return [
        builders[kind](**kwargs)
        for kind, entries in config.items()
        for kwargs in entries
    ]


def count_failures(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with ``table_name``, ``column_name``, ``check_name``, ``failures`` and ``passed``.

    ``failures`` counts duplicated values for uniqueness checks and failing rows for all others. The row-level checks
    of a table share one scan, and key counts are partially aggregated before the shuffle.
    """
    results = []
    for table in dict.fromkeys(check.table for check in checks if check.condition):
        row_checks = [
            check for check in checks if check.condition and check.table == table
        ]
        counts = tables[table].agg(
            array(*(count_if(_violates_check(check)) for check in row_checks)).alias(
                "counts"
            )
        )
        results.append(
            counts.select(
                explode_variants(
                    _result_columns(check, col("counts")[i])
                    for i, check in enumerate(row_checks)
                )
            )
        )
    for check in checks:
        if not check.condition:
            failures = coalesce(F.sum("rows"), lit(0)) if check.parent else count("*")
            counts = find_failing_keys(tables, check).agg(failures.alias("failures"))
            results.append(counts.withColumns(_result_columns(check, col("failures"))))
    passed = (col("failures") == 0).alias("passed")
    return union_all(results).select(
        "table_name", "column_name", "check_name", "failures", passed
    )


def find_failing_keys(tables: Tables, check: Check) -> DataFrame:
    """Return each ``key`` that fails a uniqueness or relationship check, with its row count in ``rows``."""
    counts = _count_keys(tables[check.table], check.column)
    if not check.parent:
        return counts.filter("rows > 1")
    parent, parent_column = check.parent
    # Filtering on the count lets Spark reuse the shuffle from the parent's own uniqueness check.
    parent_keys = _count_keys(tables[parent], parent_column).filter("rows > 0")
    return counts.join(parent_keys, "key", "left_anti")


def with_failed_checks(
    tables: Tables, checks: Sequence[Check], column: str = "broken_checks"
) -> DataFrame:
    """Return the checked table with an array column naming the checks that each row fails.

    Rows are joined only to the failing keys, which are usually few, so a mostly valid table is not shuffled.
    """
    (table,) = {check.table for check in checks}
    df = flagged = tables[table]
    violations = {check: _violates_check(check) for check in checks if check.condition}
    if key_checks := [check for check in checks if not check.condition]:
        jobs = (
            partial(stage, find_failing_keys(tables, check)) for check in key_checks
        )
        for i, (check, failing_keys) in enumerate(
            zip(key_checks, run_in_parallel(df.sparkSession, *jobs))
        ):
            flagged = join_on(
                flagged,
                failing_keys.toDF(check.column, f"_offending_{i}"),
                [check.column],
                "left",
            )
            violations[check] = col(f"_offending_{i}").isNotNull()
    names = array_compact(
        array(*(when(violations[check], check.name) for check in checks))
    )
    return flagged.select(*df.columns, names.alias(column))


def _violates_check(check: Check) -> Column:
    return expr(f"({check.condition}) IS FALSE")


def _count_keys(df: DataFrame, column: str) -> DataFrame:
    keys = df.select(col(column).alias("key")).filter("key IS NOT NULL")
    return keys.groupBy("key").agg(count("*").alias("rows"))


def _result_columns(check: Check, failures: Column) -> dict[str, Column]:
    labels = {
        "table_name": check.table,
        "column_name": check.column,
        "check_name": check.kind,
    }
    return {
        **{name: lit(label) for name, label in labels.items()},
        "failures": failures,
    }
