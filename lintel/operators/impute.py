"""Impute missing values with medians, modes and constants.

All statistics come from one table of value counts, built in a single pass with map-side aggregation. Counts can be
added and subtracted, so the statistics can also be updated incrementally without rescanning the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from lintel.operators.joins import join_on
from lintel.operators.quantiles import quantiles
from lintel.operators.reshape import explode_variants, literal_rows
from lintel.operators.skew import fits_one_task
from lintel.session import run_in_parallel
from lintel.sources.scratch import stage
from lintel.sources.tables import Table

MEDIAN = "median"
GROUP_MODE = "group_mode"
GLOBAL_MODE = "global_mode"
COUNT_KEYS = ("column_name", "group_value", "text", "number")


@dataclass(frozen=True)
class FillRule:
    """An imputation rule: use the first non-null value among ``statistics``, falling back to ``constant``."""

    statistics: Sequence[str] = ()
    constant: object = None


@dataclass(frozen=True)
class FillValues:
    """Fitted statistics: one median or mode per column, and a table with one row of modes per group."""

    medians: Mapping[str, float]
    global_modes: Mapping[str, str]
    group_modes: DataFrame | None = None

    def save(self, table: Table) -> None:
        """Overwrite ``table`` with these statistics, so that later jobs impute the same values."""
        metadata = {
            "medians": self.medians,
            "global_modes": self.global_modes,
            "by_group": self.group_modes is not None,
        }
        table.replace(
            self.group_modes if metadata["by_group"] else table.spark.range(0),
            notes=metadata,
        )

    @classmethod
    def load(cls, table: Table, version: int | None = None) -> FillValues:
        """Load the statistics saved in ``table``, defaulting to the latest version."""
        df = table.read(version)
        metadata = table.notes(version)
        return cls(
            metadata["medians"],
            metadata["global_modes"],
            df if metadata["by_group"] else None,
        )


@dataclass(frozen=True)
class Imputer:
    """Imputes nulls according to per-column ``rules``. Medians apply to numeric columns and modes to string columns.

    Group modes are keyed by the original value of the string column ``group``, where null forms its own group.
    Ties between equally frequent values resolve to the smallest value.
    """

    rules: Mapping[str, FillRule]
    group: str | None = None

    @property
    def columns(self) -> list[str]:
        """The required input columns: those with a rule, plus the group column if any rule uses it."""
        return list(
            dict.fromkeys(
                [*self.rules, self.group]
                if self._columns_using(GROUP_MODE)
                else self.rules
            )
        )

    def only(self, columns: Sequence[str]) -> Imputer:
        """Return an imputer restricted to ``columns``, so that the others need not be read."""
        return Imputer({name: self.rules[name] for name in columns}, self.group)

    def fit(self, df: DataFrame) -> FillValues:
        """Compute the statistics from the non-null values of ``df`` in a single scan."""
        return self.fit_counts(stage(self.count_values(df)))

    def count_values(self, df: DataFrame, weight: Column | None = None) -> DataFrame:
        """Return value counts as the ``COUNT_KEYS`` columns plus ``occurrences``. Each row counts ``weight`` times."""
        null_text = lit(None).cast("string")
        null_number = lit(None).cast("double")
        unpivoted = explode_variants(
            {
                "column_name": lit(name),
                "group_value": (
                    col(self.group) if GROUP_MODE in rule.statistics else null_text
                ),
                "text": null_text if MEDIAN in rule.statistics else col(name),
                "number": (
                    col(name).cast("double")
                    if MEDIAN in rule.statistics
                    else null_number
                ),
            }
            for name, rule in self.rules.items()
            if rule.statistics
        )
        values = df.select(
            unpivoted, (lit(1) if weight is None else weight).alias("occurrences")
        )
        return merge_value_counts(
            values.filter("text IS NOT NULL OR number IS NOT NULL")
        )

    def fit_counts(self, counts: DataFrame) -> FillValues:
        """Compute the statistics from a materialized result of ``count_values``."""
        return FillValues(
            *run_in_parallel(
                counts.sparkSession,
                lambda: self._medians(counts),
                lambda: self._global_modes(counts),
                lambda: self._group_modes(counts),
            )
        )

    def fill(
        self, df: DataFrame, values: FillValues, source_suffix: str | None = None
    ) -> DataFrame:
        """Impute the nulls of each column independently, based on the original row.

        If ``source_suffix`` is set, each column gets an extra column recording the source of its value: ``given``, the
        name of a statistic, ``constant`` or ``none``.
        """
        filled = {}
        for name in self.rules:
            candidates = self._offers(name, values)
            filled[name] = coalesce(*candidates.values())
            if source_suffix:
                filled[name + source_suffix] = _first_non_null_source(candidates)
        return self._with_group_modes(df, values).withColumns(filled).drop("_modes")

    def compare(
        self, df: DataFrame, old: FillValues, new: FillValues, column: str
    ) -> DataFrame:
        """Add a boolean ``column`` flagging rows that ``old`` and ``new`` impute differently. Nulls are not filled."""
        differs = lit(False)
        for name in (name for name, rule in self.rules.items() if rule.statistics):
            before = coalesce(*self._offers(name, old, "_old_modes").values())
            after = coalesce(*self._offers(name, new).values())
            differs |= isnull(name) & ~before.eqNullSafe(after)
        with_old_modes = self._with_group_modes(df, old).withColumnRenamed(
            "_modes", "_old_modes"
        )
        return (
            self._with_group_modes(with_old_modes, new)
            .withColumn(column, differs)
            .drop("_modes", "_old_modes")
        )

    def tabulate(self, spark: SparkSession, values: FillValues) -> DataFrame:
        """Return the statistics as rows of ``column_name``, ``source``, ``group_value``, ``text`` and ``number``."""
        global_stats = (
            {
                "column_name": name,
                "source": statistic,
                "group_value": lit(None).cast("string"),
                "text": lit(values.global_modes.get(name)).cast("string"),
                "number": lit(values.medians.get(name)).cast("double"),
            }
            for statistic in (MEDIAN, GLOBAL_MODE)
            for name in self._columns_using(statistic)
        )
        stats_df = literal_rows(spark, global_stats)
        if values.group_modes is not None:
            wide = values.group_modes.select(
                col(self.group).alias("group_value"), "_modes.*"
            )
            per_group = wide.unpivot(
                "group_value", None, "column_name", "text"
            ).withColumn("source", lit(GROUP_MODE))
            stats_df = stats_df.unionByName(per_group, allowMissingColumns=True)
        return stats_df.dropna(how="all", subset=["text", "number"])

    def _with_group_modes(self, df: DataFrame, values: FillValues) -> DataFrame:
        return (
            df
            if values.group_modes is None
            else join_on(df, values.group_modes, [self.group], "left")
        )

    def _offers(
        self, name: str, values: FillValues, modes_col: str = "_modes"
    ) -> dict[str, Column]:
        builders = {
            MEDIAN: lambda: lit(values.medians.get(name)).cast("double"),
            GROUP_MODE: lambda: col(modes_col)[name],
            GLOBAL_MODE: lambda: lit(values.global_modes.get(name)),
        }
        rule = self.rules[name]
        statistics = {statistic: builders[statistic]() for statistic in rule.statistics}
        return {"given": col(name), **statistics, "constant": lit(rule.constant)}

    def _columns_using(self, statistic: str) -> list[str]:
        return [
            name for name, rule in self.rules.items() if statistic in rule.statistics
        ]

    def _medians(self, counts: DataFrame) -> dict[str, float]:
        if not self._columns_using(MEDIAN):
            return {}
        medians = quantiles(
            counts,
            ["column_name"],
            col("number"),
            {"median": 0.5},
            "occurrences",
            is_small=fits_one_task(counts),
        )
        return dict(medians.select("column_name", "median").collect())

    def _global_modes(self, counts: DataFrame) -> dict[str, str]:
        if not (columns := self._columns_using(GLOBAL_MODE)):
            return {}
        totals = (
            _filter_text_counts(counts)
            .groupBy("column_name", "text")
            .agg(F.sum("occurrences").alias("occurrences"))
        )
        return totals.agg(*map(_text_mode, columns)).first().asDict()

    def _group_modes(self, counts: DataFrame) -> DataFrame | None:
        if not (columns := self._columns_using(GROUP_MODE)):
            return None
        grouped = _filter_text_counts(counts).groupBy(
            col("group_value").alias(self.group)
        )
        return stage(grouped.agg(struct(*map(_text_mode, columns)).alias("_modes")))


def merge_value_counts(counts: DataFrame) -> DataFrame:
    """Merge value counts, dropping values whose counts sum to zero."""
    return (
        counts.groupBy(*COUNT_KEYS)
        .agg(F.sum("occurrences").alias("occurrences"))
        .filter("occurrences <> 0")
    )


def _first_non_null_source(candidates: Mapping[str, Column]) -> Column:
    """Return the first non-null candidate's name. A single CASE lets Spark test for a name without materializing it."""
    (first_name, first_value), *fallbacks = candidates.items()
    source = when(first_value.isNotNull(), first_name)
    for name, value in fallbacks:
        source = source.when(value.isNotNull(), name)
    return source.otherwise("none")


def _filter_text_counts(counts: DataFrame) -> DataFrame:
    return counts.filter("text IS NOT NULL")


def _text_mode(column: str) -> Column:
    """Return an aggregate over value counts that gives the mode of ``column``. Ties resolve to the smallest value."""
    return expr(
        f"min(struct(-occurrences, text)) FILTER (WHERE column_name = '{column}').text AS `{column}`"
    )
