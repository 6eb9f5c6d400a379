"""Skew handling: detect and route hot groups, which are too large for one task.

Operators that need a whole group (lag and lead, connected components) count the rows per group first. Ordinary groups
are processed directly with one shuffle, while each hot group is distributed across the cluster. Both paths give the
same, exact result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from lintel.operators.joins import join_on
from lintel.sources.scratch import stage

HOT_GROUP_SETTING = "spark.lintel.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 250_000

Transform = Callable[[DataFrame], DataFrame]


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a single task may process."""
    return int(spark.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))


def fits_one_task(materialized: DataFrame) -> bool:
    """Check whether a materialized table is too small to have a hot group. File metadata gives the row count."""
    return materialized.count() <= get_hot_group_threshold(materialized.sparkSession)


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Collect the values of ``key`` whose row count exceeds the hot group threshold, which bounds the result size."""
    counts = df.groupBy(key).agg(count("*").alias("_rows"))
    return [
        row[0]
        for row in counts.filter(
            col("_rows") > get_hot_group_threshold(df.sparkSession)
        ).collect()
    ]


@dataclass(frozen=True)
class Groups:
    """Grouping keys and their hot groups: all if ``all_hot`` is set, otherwise those listed in ``hot``, if any."""

    keys: tuple[str, ...]
    hot: DataFrame | None
    all_hot: bool = False

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> Groups:
        """Detect hot groups by counting the rows per group, in one pass over the key columns."""
        counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
        hot_keys = stage(
            counts.filter(col("_rows") > get_hot_group_threshold(df.sparkSession)).drop(
                "_rows"
            )
        )
        return cls(tuple(keys), None if hot_keys.isEmpty() else hot_keys)

    def route(self, df: DataFrame, ordinary: Transform, hot: Transform) -> DataFrame:
        """Apply ``hot`` to the hot groups and ``ordinary`` to the rest, then union the results."""
        if self.all_hot:
            return hot(df)
        if self.hot is None:
            return ordinary(df)
        ordinary_rows, hot_rows = (
            join_on(df, self.hot, self.keys, how) for how in ("left_anti", "left_semi")
        )
        return ordinary(ordinary_rows).unionByName(hot(hot_rows))

    def separately(
        self, df: DataFrame, pipeline: Callable[[DataFrame, Groups], DataFrame]
    ) -> DataFrame:
        """Run a multi-step ``pipeline`` on ordinary and hot groups separately, avoiding a split and union per step."""
        ordinary = Groups(self.keys, None)
        hot = Groups(self.keys, self.hot, all_hot=True)
        return self.route(
            df,
            lambda subset: pipeline(subset, ordinary),
            lambda subset: pipeline(subset, hot),
        )
