"""Exact column statistics for a data catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, count, length, lit, posexplode

from lintel.operators.reshape import literal_rows, union_all
from lintel.session import session_settings, get_shuffle_partitions
from lintel.sources.scratch import stage

# Each task keeps the distinct values it scans in memory, where they take many times their compressed size.
_SCAN_BYTES_PER_TASK = "16m"


def profile_columns(
    tables: Mapping[str, DataFrame], cells_per_task: int = 4_000_000
) -> DataFrame:
    """Return one row per column of each table, with its row, null and distinct counts.

    String columns also get a blank count, maximum length and most frequent value. Values are scanned once and
    pre-aggregated before the shuffle, and no column is gathered into a single task. The partition count is derived
    from the tables' row counts, so that each task handles at most about ``cells_per_task`` values.
    """
    cells = union_all(
        df.select(
            lit(table).alias("table_name"),
            posexplode(_to_canonical_strings(df)).alias("position", "value"),
        )
        for table, df in tables.items()
    )
    value_counts = cells.groupBy("table_name", "position", "value").agg(
        count("*").alias("n")
    )
    stats = value_counts.groupBy("table_name", "position").agg(
        F.sum("n").alias("row_count"),
        F.expr("sum(n) FILTER (WHERE value IS NULL) AS null_count"),
        count("value").alias("distinct_count"),
        F.expr("sum(n) FILTER (WHERE trim(value) = '') AS blank_count"),
        F.max(length("value")).alias("max_length"),
        F.expr(
            "min(struct(-n AS rarity, value)) FILTER (WHERE value IS NOT NULL) AS top"
        ),
    )
    with session_settings(
        stats.sparkSession, _task_size_settings(tables, cells_per_task)
    ):
        stats = stage(stats.coalesce(1))
    return (
        _list_schema_columns(tables)
        .join(stats, ["table_name", "position"], "left")
        .selectExpr(
            "table_name",
            "column_name",
            "position + 1 AS column_no",
            "coalesce(row_count, 0) AS row_count",
            "coalesce(null_count, 0) AS null_count",
            "coalesce(distinct_count, 0) AS distinct_count",
            "CASE WHEN is_text THEN coalesce(blank_count, 0) END AS blank_count",
            "CASE WHEN is_text THEN max_length END AS max_length",
            "CASE WHEN is_text THEN top.value END AS top_value",
            "CASE WHEN is_text THEN -top.rarity END AS top_count",
        )
    )


def _task_size_settings(
    tables: Mapping[str, DataFrame], cells_per_task: int
) -> dict[str, str]:
    """Return settings that cap the values per task. AQE coalescing is off, as it would merge by compressed size."""
    cell_counts = union_all(
        df.agg((count("*") * len(df.columns)).alias("cells")) for df in tables.values()
    )
    num_tasks = cell_counts.agg(ceil(F.sum("cells") / cells_per_task)).first()[0]
    return {
        "spark.sql.files.maxPartitionBytes": _SCAN_BYTES_PER_TASK,
        "spark.sql.shuffle.partitions": str(
            max(num_tasks, get_shuffle_partitions(cell_counts.sparkSession))
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


def _to_canonical_strings(df: DataFrame) -> Column:
    """Cast a row's values to strings that are equal if and only if the values are. Adding zero normalizes -0.0."""
    exprs = (
        f"`{name}` + 0" if dtype in ("float", "double") else f"`{name}`"
        for name, dtype in df.dtypes
    )
    return array(*(F.expr(f"CAST({expr} AS string)") for expr in exprs))


def _list_schema_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List the columns from each table's schema, so that empty tables are reported too."""
    spark = next(iter(tables.values())).sparkSession
    column_metadata = (
        {
            "table_name": table,
            "position": position,
            "column_name": name,
            "is_text": dtype == "string",
        }
        for table, df in tables.items()
        for position, (name, dtype) in enumerate(df.dtypes)
    )
    return literal_rows(spark, column_metadata)
