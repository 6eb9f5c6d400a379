"""Rule-based column transformations."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

ColumnRule = Callable[[Column], Column]


def apply_rules(df: DataFrame, rules: Mapping[str, ColumnRule]) -> DataFrame:
    """Replace each column that has a rule with the rule's result. Rules for missing columns are skipped."""
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            name: rule(col(name))
            for name, rule in rules.items()
            if name in existing_columns
        }
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def processing_timestamp(timestamp: datetime | None = None) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal, defaulting to the current UTC time."""
    return lit((timestamp or utc_now()).isoformat()).cast("timestamp_ntz")
