"""Impute missing numeric values with the median of the most specific group that has enough values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from lintel.operators.joins import lookup
from lintel.operators.quantiles import quantiles
from lintel.operators.reshape import expand_grouping_sets
from lintel.sources.scratch import stage


@dataclass(frozen=True)
class GroupingLevel:
    """A grouping whose medians require at least ``min_values`` values. With no keys, all rows form one group."""

    name: str
    keys: Sequence[str] = ()
    min_values: int = 1


def fill_from_local_medians(
    df: DataFrame, columns: Mapping[str, str], levels: Sequence[GroupingLevel]
) -> DataFrame:
    """Fill the nulls of each column with the exact median of the first level that has one for the row.

    ``columns`` maps each numeric column to a new column recording the value's source: ``given``, a level name, or
    ``none``. A row skips any level for which it has a null key. The medians of all levels are computed together.
    """
    keys = list(dict.fromkeys(key for level in levels for key in level.keys))
    values = df.unpivot(keys, list(columns), "_column", "_number").filter(
        "_number IS NOT NULL"
    )
    expanded = expand_grouping_sets(
        values, "_level", {level.name: level.keys for level in levels}
    )
    medians = stage(
        quantiles(
            expanded, ["_level", *keys, "_column"], col("_number"), {"_median": 0.5}
        )
    )

    candidates = {name: {"given": col(name)} for name in columns}
    median_struct = struct(
        *(
            F.max(when(col("_column") == name, col("_median"))).alias(name)
            for name in columns
        )
    )
    joined = df
    for i, level in enumerate(levels):
        eligible = medians.filter(
            (col("_level") == level.name) & (col("value_count") >= level.min_values)
        )
        lookup_df = eligible.groupBy(*level.keys).agg(
            median_struct.alias(f"_medians_{i}")
        )
        joined = (
            lookup(joined, lookup_df, level.keys)
            if level.keys
            else joined.withColumn(f"_medians_{i}", lookup_df.scalar())
        )
        for name in columns:
            candidates[name][level.name] = col(f"_medians_{i}")[name]

    filled = {name: coalesce(*candidates[name].values()) for name in columns}
    for name, source_col in columns.items():
        sources = (
            when(value.isNotNull(), source)
            for source, value in candidates[name].items()
        )
        filled[source_col] = coalesce(*sources, lit("none"))
    return joined.withColumns(filled).select(*df.columns, *columns.values())
