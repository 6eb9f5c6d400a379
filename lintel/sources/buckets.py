"""Bucketed Parquet datasets, which Spark can join and aggregate on the bucket column without a shuffle.

Spark tracks bucketing metadata only in its catalog, so each directory is temporarily registered as an external table
while it is written or opened.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lintel.session import session_settings, get_shuffle_partitions
from lintel.sources.files import Folder
from lintel.sources.scratch import create_scratch_folder, stage

BUCKETS_SETTING = "spark.lintel.buckets"


def get_bucket_count(spark: SparkSession) -> int:
    """Return the configured bucket count, defaulting to the number of shuffle partitions. 0 disables bucketing."""
    return int(spark.conf.get(BUCKETS_SETTING, str(get_shuffle_partitions(spark))))


def write_bucketed(rows: DataFrame, path: str, column: str, num_buckets: int) -> bool:
    """Write one sorted file per bucket to a new directory. Return ``False`` if empty input produced no files."""
    with _temporary_table_name(rows.sparkSession) as table_name:
        writer = (
            rows.repartition(num_buckets, column)
            .write.bucketBy(num_buckets, column)
            .sortBy(column)
        )
        writer.saveAsTable(table_name, "parquet", path=path)
    return Folder(rows.sparkSession, path).size() > 0


def read_bucketed(
    spark: SparkSession, schema: StructType, path: str, column: str, num_buckets: int
) -> DataFrame:
    """Read a directory written by ``write_bucketed``. The bucket column and count must match those of the write."""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY (`{column}`) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


def stage_in_buckets(rows: DataFrame, column: str) -> DataFrame:
    """Like ``stage``, but bucket by ``column`` so downstream writes with the same bucketing avoid another shuffle."""
    spark = rows.sparkSession
    if not (num_buckets := get_bucket_count(spark)):
        return stage(rows)
    path = f"{create_scratch_folder(spark, 'stage')}/buckets"
    schema = rows.schema.toNullable()
    if not write_bucketed(rows, path, column, num_buckets):
        return spark.read.schema(schema).parquet(path)
    return read_bucketed(spark, schema, path, column, num_buckets)


def force_bucketed_scan(spark: SparkSession) -> AbstractContextManager[None]:
    """Force bucketed scans within the context, so each task reads one bucket and sorts only that bucket on write."""
    return session_settings(
        spark, {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Dropping an external table does not affect its files or the DataFrames that read them.
    """
    table_name = f"lintel_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
