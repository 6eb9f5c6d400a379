"""Audits of delivered files, read directly from the archive table and parsed with the loader's rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_size,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    isnull,
    lit,
    nullifzero,
    posexplode_outer,
    when,
)

from lintel.catalog import query
from lintel.functions.csv_text import (
    first_record,
    header_names,
    split_fields,
    split_records,
)
from lintel.schema import TEXT_COLUMNS
from lintel.sources.inputs import read_input

_RECORDS_PER_CHUNK = 1000


def audit_csv_records(files: DataFrame) -> DataFrame:
    """Count each file's header columns and records, and how many records are short, long or multiline.

    Each file is stored as a single value, so one task splits it into records. The records are then repartitioned to
    parse their fields in parallel.
    """
    split_df = files.select(
        "file_id", "file_name", split_records(col("content")).alias("records")
    )
    header_column_count = coalesce(array_size(split_fields(get("records", 0))), lit(0))
    records = split_df.withColumn("header_columns", header_column_count).select(
        "file_id",
        "file_name",
        "header_columns",
        posexplode_outer("records").alias("record_no", "record"),
    )
    records = records.repartition(
        "file_id", floor(col("record_no") / _RECORDS_PER_CHUNK)
    )
    data_records = records.withColumn(
        "record", when(col("record_no") > 0, col("record"))
    )
    audit_df = data_records.withColumn(
        "surplus", array_size(split_fields(col("record"))) - col("header_columns")
    )
    return audit_df.groupBy("file_id", "file_name", "header_columns").agg(
        count("record").alias("rows_read"),
        count_if(col("surplus") < 0).alias("short_rows"),
        count_if(col("surplus") > 0).alias("long_rows"),
        count_if(col("record").rlike("[\r\n]")).alias("multiline_rows"),
    )


def detect_header_drift(
    files: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Return the columns that are ``missing``, ``unexpected`` or ``moved`` in each file's header."""
    expected = lit([name.upper() for name in columns])
    headers = files.select(
        "file_id", header_names(first_record(col("content"))).alias("found")
    )
    columns_df = headers.withColumn(
        "column_name", explode(array_union(expected, "found"))
    )
    positions = {
        f"{side}_position": nullifzero(array_position(header, col("column_name"))).cast(
            "int"
        )
        for side, header in {"expected": expected, "found": col("found")}.items()
    }
    drift = (
        when(isnull("found_position"), "missing")
        .when(isnull("expected_position"), "unexpected")
        .when(col("found_position") != col("expected_position"), "moved")
    )
    drift_df = columns_df.withColumns(positions).select(
        "file_id", "column_name", drift.alias("drift"), *positions
    )
    return drift_df.filter("drift IS NOT NULL")


@query
def bronze_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each delivered file, and the malformed records that the loader has to repair.

    The loader silently pads short records and truncates long ones. A high count of either indicates a broken supplier
    export.
    """
    return audit_csv_records(read_input(spark, data_dir, "listing_files"))


@query
def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between the headers of delivered files and the bronze schema.

    A renamed column appears as one missing and one unexpected name, and would otherwise only surface as nulls.
    Positions are 1-based. Case, quotes and surrounding spaces are ignored.
    """
    return detect_header_drift(read_input(spark, data_dir, "listing_files"))
