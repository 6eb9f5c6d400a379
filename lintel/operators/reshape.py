"""Helpers for unpivoting, exploding and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from lintel.session import get_shuffle_partitions

_REPEAT_CHUNK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def explode_variants(variants: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column for ``select`` that emits one row per variant, with its entries as columns."""
    return inline(
        array(
            *(
                struct(*(value.alias(name) for name, value in row.items()))
                for row in variants
            )
        )
    )


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, this needs no Python on the executors."""
    literals = ({name: lit(value) for name, value in row.items()} for row in rows)
    return spark.range(1, numPartitions=1).select(explode_variants(literals))


def expand_grouping_sets(
    df: DataFrame, level_col: str, grouping_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Emit each row once per named grouping set, setting the keys outside that set to null."""
    all_keys = list(
        dict.fromkeys(
            key for level_keys in grouping_sets.values() for key in level_keys
        )
    )
    variants = (
        {
            level_col: lit(level),
            **{key: when(lit(key in level_keys), col(key)) for key in all_keys},
        }
        for level, level_keys in grouping_sets.items()
    )
    return df.select(
        explode_variants(variants),
        *(name for name in df.columns if name not in all_keys),
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times. Large counts are chunked and repartitioned to avoid skew."""
    remaining = explode(sequence(col(count_col), lit(1), lit(-_REPEAT_CHUNK)))
    chunks = (
        df.filter(col(count_col) > 0).withColumn("_left", remaining).drop(count_col)
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    copy_index = explode(sequence(lit(1), least("_left", lit(_REPEAT_CHUNK))))
    return repartitioned.withColumn("_copy", copy_index).drop("_left", "_copy")
