"""Change detection between two snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, struct, when

from lintel.functions.text import concat_matching_names
from lintel.operators.joins import join_on


def diff_snapshots(
    old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per inserted, deleted or updated key. Keys must be unique within each snapshot.

    The result contains the keys, ``change_type``, the ``changed_columns`` of an update, and the compared values of each
    side as the structs ``old`` and ``new``. Both key and value comparisons are null-safe.
    """
    before, after = (
        df.select(*keys, struct(*columns).alias(side))
        for side, df in (("old", old), ("new", new))
    )
    changed_columns = concat_matching_names(
        {name: expr(f"NOT old.`{name}` <=> new.`{name}`") for name in columns}
    )
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return (
        join_on(before, after, keys, "full")
        .filter("NOT old <=> new")
        .select(*keys, change_type.alias("change_type"), "old", "new")
        .withColumn(
            "changed_columns", when(col("change_type") == "update", changed_columns)
        )
    )
