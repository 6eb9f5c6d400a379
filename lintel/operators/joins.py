"""Null-safe equi-joins that allow skewed partitions to be split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lintel.session import get_shuffle_partitions

# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8
_PREFILTER_BUCKETS = 1 << 22


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` using null-safe equality. The result keeps the left side's key columns.

    No broadcast hint is applied: Spark broadcasts a side that is under its size threshold and shuffles otherwise.
    A null-safe join never reuses the partitioning of an upstream aggregate or window, so both sides read directly
    from a shuffle. Adaptive query execution (AQE) needs that plan shape to split a skewed partition across tasks.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like ``join_on``, except that null keys never match."""
    for key in keys:
        lookup_df = lookup_df.filter(col(key).isNotNull())
    return join_on(df, lookup_df, keys, how)


def prefilter_by_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys_df`` ahead of an exact join, without shuffling ``df``.

    Keys are hashed into about four million buckets and only the non-empty ones are broadcast, which caps the size.
    """
    bucket = pmod(xxhash64(key), lit(_PREFILTER_BUCKETS))
    return df.join(
        broadcast(keys_df.select(bucket.alias("_slot")).distinct()),
        bucket == col("_slot"),
        "left_semi",
    )


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, hot_keys: Sequence, how: str = "left"
) -> DataFrame:
    """Run a ``lookup`` that salts ``hot_keys`` across all tasks and replicates their lookup rows for each salt.

    AQE detects skew by compressed size, so it can miss a hot key whose rows are very similar. ``df`` must be read
    directly from files, so that a retried task assigns the same salts.
    """
    if not hot_keys:
        return lookup(df, lookup_df, [key], how)
    num_salts = _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    is_hot = col(key).isin(hot_keys) | isnull(key)
    salted = df.withColumn(
        "_salt", when(is_hot, monotonically_increasing_id() % num_salts).otherwise(0)
    )
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    replicated = lookup_df.filter(isnotnull(key)).withColumn(
        "_salt", explode(sequence(lit(0), max_salt))
    )
    return lookup(salted, replicated, [key, "_salt"], how).drop("_salt")
