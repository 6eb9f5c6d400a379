"""Joins for inputs of unknown size and key skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from lintel.operators.skew import get_hot_group_threshold
from lintel.session import get_shuffle_partitions
from lintel.sources.scratch import stage

_FEW_ROWS = 100


def skew_aware_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "left",
    strategy: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per ``join_key``, salting hot keys to spread them across tasks.

    A key is hot if it exceeds one task's even share of the rows. Its salt count scales with its row count, and only the
    lookup rows for hot keys are replicated. ``df`` must be read directly from files so that salting is deterministic
    across task retries. ``strategy`` is a join hint.
    """
    spark = df.sparkSession
    rows_per_task = max(df.count() // get_shuffle_partitions(spark), _FEW_ROWS)
    num_salts = ceil(
        count("*") / min(rows_per_task, get_hot_group_threshold(spark))
    ).alias("_salts")
    hot_keys = stage(
        df.groupBy(col(join_key).alias("_hot")).agg(num_salts).filter("_salts > 1")
    )

    def join_with_hint(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        return left.join(right.hint(strategy) if strategy else right, list(keys), how)

    if hot_keys.isEmpty():
        return join_with_hint(df, lookup_df, join_key)
    is_hot = col(join_key).eqNullSafe(col("_hot"))
    salted = df.withColumn("_salt", monotonically_increasing_id()).join(
        hot_keys, is_hot
    )
    salted = salted.withColumn("_salt", pmod(xxhash64("_salt"), "_salts")).drop(
        *hot_keys.columns
    )
    salt_values = explode(sequence(lit(0), col("_salts") - 1))
    replicated_lookup = (
        lookup_df.join(hot_keys, is_hot)
        .withColumn("_salt", salt_values)
        .drop(*hot_keys.columns)
    )
    unsalted_result = join_with_hint(
        df.join(hot_keys, is_hot, "left_anti"), lookup_df, join_key
    )
    return unsalted_result.unionByName(
        join_with_hint(salted, replicated_lookup, join_key, "_salt").drop("_salt")
    )
