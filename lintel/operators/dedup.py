"""Deduplication operators. Each one reduces rows per key before the shuffle, so hot keys add no extra cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, desc_nulls_first, struct


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key by ``order``, numbered from 1 in ``rank_col``. Null keys form one group.

    Spark also applies the limit within each input partition, for ``n`` up to its window group limit threshold (1000).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``."""
    return top_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def keep_latest(rows: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Return the row with the latest ``time`` per key. A null timestamp counts as the latest.

    Ties are broken by the remaining columns, ascending from left to right, so the result is independent of input order.
    """
    return first_per_key(
        rows, keys, [desc_nulls_first(time), *_columns_except(rows, [*keys, time])]
    )


def keep_earliest(
    rows: DataFrame, keys: Sequence[str], time: str, removed_col: str = "removed_rows"
) -> DataFrame:
    """Return the earliest row per key by ``time``, with a count of removed rows. Ties break as in ``keep_latest``."""
    earliest = F.min(struct(time, *_columns_except(rows, [*keys, time])))
    grouped = rows.groupBy(*keys).agg(
        earliest.alias("_row"), (count("*") - 1).alias(removed_col)
    )
    return grouped.select(*keys, "_row.*", removed_col).select(
        *rows.columns, removed_col
    )


def collapse_duplicates(
    rows: DataFrame, time: str, count_col: str = "copies"
) -> DataFrame:
    """Deduplicate on all columns except ``time``, keeping the earliest time and the row count of each group."""
    group_columns = [col(f"`{name}`") for name in _columns_except(rows, [time])]
    return rows.groupBy(*group_columns).agg(
        F.min(time).alias(time), count("*").alias(count_col)
    )


def count_per_key(
    rows: DataFrame, key: str, count_col: str, weight: Column | None = None
) -> DataFrame:
    """Return one row per non-null key with its row count. The other columns are only meaningful if the count is 1."""
    total = count("*") if weight is None else F.sum(weight)
    values = (
        any_value(name).alias(name) for name in _columns_except(rows, [key, count_col])
    )
    return (
        rows.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(total.alias(count_col), *values)
    )


def filter_unique_keys(
    rows: DataFrame, key: str, weight: Column | None = None
) -> DataFrame:
    """Return the rows whose key is non-null and occurs exactly once. Each row counts ``weight`` times."""
    return (
        count_per_key(rows, key, "_rows", weight)
        .filter("_rows = 1")
        .select(*rows.columns)
    )


def _columns_except(rows: DataFrame, excluded: Sequence[str]) -> list[str]:
    return [name for name in rows.columns if name not in excluded]
