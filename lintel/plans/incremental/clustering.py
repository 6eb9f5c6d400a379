"""A fact table partitioned by month and clustered by location, so reports and backfills can skip unrelated files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id, trunc

from lintel.catalog import query
from lintel.functions.numbers import finite_or_null
from lintel.operators.joins import lookup
from lintel.sources.inputs import read_input
from lintel.sources.tables import Table, create_scratch_table


def with_month(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Add ``month_start``, derived from the earliest date in the time dimension for each fact's ``time_key``."""
    months = dates.groupBy("time_key").agg(
        trunc(F.min("listing_date"), "month").alias("month_start")
    )
    return lookup(facts, months, ["time_key"])


def write_partitioned_by_month(table: Table, facts: DataFrame) -> None:
    """Overwrite the table, partitioned by month and sorted by location within each partition."""
    table.replace(_cluster_by_location(facts), partition_by=["month_start"])


def overwrite_month_partition(
    table: Table, facts: DataFrame, month_start: date | None
) -> None:
    """Overwrite one month's partition with that month's ``facts``, leaving other partitions untouched."""
    condition = (
        f"month_start = DATE '{month_start.isoformat()}'"
        if month_start
        else "month_start IS NULL"
    )
    table.replace_where(_cluster_by_location(facts.filter(condition)), condition)


def _cluster_by_location(facts: DataFrame) -> DataFrame:
    """Range-partition evenly and sort. Salting with the input partition ID lets a skewed location span files."""
    sort_keys = ["month_start", "location_key"]
    partitioned = facts.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *sort_keys, "_origin"
    )
    return partitioned.drop("_origin").sortWithinPartitions(*sort_keys)


@query
def fact_clustered_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored facts by month and location, backfill the latest month, and return monthly aggregates.

    All facts are preserved; those without a known date go to the null partition. The aggregates are computed from the
    written table, so they can be reconciled with the source.
    """
    facts = with_month(
        read_input(spark, data_dir, "mart_facts"),
        read_input(spark, data_dir, "mart_dates"),
    )
    table = create_scratch_table(spark, "facts-by-month")
    write_partitioned_by_month(table, facts)
    overwrite_month_partition(table, facts, facts.agg(F.max("month_start")).first()[0])
    return (
        table.read()
        .groupBy("month_start")
        .agg(
            count("*").alias("row_count"),
            count_distinct("location_key").alias("location_count"),
            F.sum(finite_or_null(col("price"))).alias("total_price"),
        )
    )
