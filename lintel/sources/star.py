"""Star schema access for reports and models.

Key uniqueness and referential integrity are not assumed: fact and dimension keys may be duplicated, null or unmatched.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, lit, try_divide

from lintel.functions.numbers import is_finite
from lintel.operators.dedup import count_per_key, filter_unique_keys, keep_latest
from lintel.operators.joins import salted_lookup
from lintel.operators.skew import find_hot_keys, fits_one_task
from lintel.sources.inputs import read_input

Names = Sequence[str]


@dataclass(frozen=True)
class Star:
    """A fact table and its dimensions. Each join method takes the attributes to select from each dimension.

    The property dimension grows with the fact table and needs a shuffle join, so hot keys are detected and salted.
    """

    facts: DataFrame
    locations: DataFrame
    properties: DataFrame
    dates: DataFrame
    is_totalled: bool = False

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Star:
        """Read the star schema from the four ``mart_`` tables in ``data_dir``."""
        tables = ("mart_facts", "mart_locations", "mart_properties", "mart_dates")
        return cls(*(read_input(spark, data_dir, name) for name in tables))

    def priced(self) -> Star:
        """Return a copy restricted to facts with a valid price and surface area, with ``unit_price`` added."""
        return replace(self, facts=with_unit_price(self.facts))

    def totalled(self, key: str, **aggregates: Column) -> Star:
        """Return a copy with the facts pre-aggregated to one row per ``key``, avoiding skew when joining on it."""
        facts = self.facts.groupBy(key).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return replace(self, facts=facts, is_totalled=True)

    def joined(
        self, locations: Names = (), properties: Names = (), dates: Names = ()
    ) -> DataFrame:
        """Inner join the facts to the dimensions. Each output row represents ``weight`` joined rows.

        Dimension rows with the same key and attributes are collapsed into a count, so duplicates on both sides of a
        join key don't cause a many-to-many fan-out.
        """
        df = self.facts.drop("created_at").withColumn("weight", lit(1).cast("bigint"))
        for key, dimension, attributes in self._wanted(locations, properties, dates):
            counts_df = dimension.groupBy(key, *attributes).agg(
                count("*").alias("copies")
            )
            hot_keys = self._hot_keys(key)
            joined_df = (
                salted_lookup(df, counts_df, key, hot_keys, "inner")
                if hot_keys
                else df.join(counts_df, key)
            )
            df = joined_df.withColumn("weight", F.expr("weight * copies")).drop(
                "copies"
            )
        return df

    def unambiguous(
        self, locations: Names = (), properties: Names = (), dates: Names = ()
    ) -> DataFrame:
        """Return the inner join rows whose listing key is non-null and unique in the join result."""
        df = self.facts.drop("created_at").withColumn("matches", lit(1).cast("bigint"))
        for key, dimension, attributes in self._wanted(locations, properties, dates):
            counts_df = count_per_key(dimension.select(key, *attributes), key, "rows")
            joined_df = salted_lookup(df, counts_df, key, self._hot_keys(key), "inner")
            df = joined_df.withColumn("matches", greatest("matches", "rows")).drop(
                "rows"
            )
        return filter_unique_keys(df, "listing_key", col("matches")).drop("matches")

    def widened(
        self, locations: Names = (), properties: Names = (), dates: Names = ()
    ) -> DataFrame:
        """Left join the latest dimension row per key. Each fact appears exactly once, with nulls where unmatched."""
        df = self.facts.drop("created_at")
        for key, dimension, attributes in self._wanted(locations, properties, dates):
            latest_df = keep_latest(
                dimension.select(key, "created_at", *attributes), [key], "created_at"
            )
            df = salted_lookup(
                df, latest_df.drop("created_at"), key, self._hot_keys(key)
            )
        return df

    def _hot_keys(self, key: str) -> list:
        if key != "property_key" or self.is_totalled or fits_one_task(self.properties):
            return []
        return find_hot_keys(self.facts, key)

    def _wanted(
        self, locations: Names, properties: Names, dates: Names
    ) -> Iterator[tuple[str, DataFrame, Names]]:
        """Return the requested dimensions in join order: the largest first, while the fact rows are still narrow."""
        dimensions = (
            ("property_key", self.properties, properties),
            ("location_key", self.locations, locations),
            ("time_key", self.dates, dates),
        )
        return (dimension for dimension in dimensions if dimension[2])


def has_price() -> Column:
    """Return a predicate that checks that the price is positive and finite."""
    return (col("price") > 0) & is_finite("price")


def with_unit_price(facts: DataFrame) -> DataFrame:
    """Filter to facts with a positive, finite price and a positive area, and add ``unit_price`` (per square metre)."""
    valid_df = facts.filter(has_price() & (col("surface_m2") > 0))
    return valid_df.withColumn("unit_price", try_divide("price", "surface_m2"))


def weighted_sum(value: Column | str) -> Column:
    """Sum ``value``, weighted by the ``weight`` column from ``Star.joined``."""
    return F.sum(col("weight") * (col(value) if isinstance(value, str) else value))


def weighted_count(value: Column | str | None = None) -> Column:
    """Return the weighted row count. If ``value`` is given, count only rows where it is not null."""
    return (
        F.sum("weight") if value is None else weighted_sum(isnotnull(value).cast("int"))
    )


def weighted_mean(value: Column | str) -> Column:
    """Return the weighted mean of ``value``, or null if all values are null."""
    return try_divide(weighted_sum(value), weighted_count(value))
