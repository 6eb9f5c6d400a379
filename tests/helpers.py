"""Helpers for building test data and comparing results."""

import io
import math
import uuid
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lintel.schema import INPUT_SCHEMAS
from lintel.sources.tables import Table
from lintel.sql import load_equivalent_sql

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

# A synthetic listing that passes every validation rule; tests override the fields they exercise.
VALID_LISTING = {
    "listing_id": "1",
    "property_type": "house",
    "country": "Norland",
    "city": "Avon",
    "neighborhood": "Centre",
    "surface_m2": "100",
    "num_rooms": "3",
    "num_bathrooms": "1",
    "floor": "0",
    "year_built": "1990",
    "price": "200000",
    "listing_date": "2026-01-10",
    "condition": "good",
    "heating_type": "gas",
    "parking": "yes",
    "energy_rating": "C",
    "ingestion_timestamp": datetime(2026, 1, 10),
}


def listing(listing_id="1", **fields):
    return {**VALID_LISTING, "listing_id": listing_id, **fields}


def update(update_id, listing_id, delivery_day, event_time, withdrawn=False, **fields):
    """Build a change feed record.

    ``delivery_day`` and ``event_time`` are days of April 2026; ``event_time`` also accepts a full timestamp.
    """
    timestamp = (
        event_time
        if isinstance(event_time, datetime)
        else datetime(2026, 4, event_time)
    )
    metadata = {
        "update_id": update_id,
        "batch_date": date(2026, 4, delivery_day),
        "is_withdrawn": withdrawn,
    }
    return listing(listing_id, ingestion_timestamp=timestamp, **metadata, **fields)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts, with missing fields null. ``schema`` is an input table name or DDL."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), INPUT_SCHEMAS.get(schema, schema)
    )


def evaluate(spark, column_fn, inputs, data_type="string"):
    """Apply a column function to ``inputs`` and return a dict mapping each input to its result."""
    df = make_df(
        spark, f"value {data_type}", [(value,) for value in inputs]
    ).repartition(1)
    return dict(df.select("value", column_fn(col("value"))).collect())


def collect_sorted(rows, *columns):
    """Collect a DataFrame as a list of tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in (rows.select(*columns) if columns else rows).collect()),
        key=_row_sort_key,
    )


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, with a tolerance for float summation order."""
    actual = sorted(map(tuple, actual), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(expected)


def run_sql(statement, data_dir):
    """Run SQL in DuckDB on the input tables in ``data_dir``. Return the schema, using Spark type names, and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        result = connection.sql(statement)
        spark_types = [
            _SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(result_df, query_name, data_dir):
    expected_dtypes, expected_rows = run_sql(load_equivalent_sql(query_name), data_dir)
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df.collect(), expected_rows)


def edit_distance(a, b):
    """Compute the Levenshtein distance in code points using the standard dynamic programming algorithm."""
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def plan_of(rows):
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def with_read_counter(rows, column):
    """Wrap ``column`` in a pass-through UDF. Return the DataFrame and an accumulator counting rows read through it."""
    read_counter = rows.sparkSession.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda value: read_counter.add(1) or value, rows.schema[column].dataType
    ).asNondeterministic()
    return rows.withColumn(column, counting_udf(column)), read_counter


@contextmanager
def recorded_writes():
    """Capture every DataFrame written as Parquet within the block."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(self, *args, **kwargs):
        written_dfs.append(self._df)
        original_write(self, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield written_dfs


@contextmanager
def recorded_stages(spark):
    """Capture metrics for every Spark stage run within the block. The yielded list is populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group)
        for sid in tracker.getJobInfo(job_id).stageIds
    }
    stages.extend(
        store.lastStageAttempt(sid)
        for sid in sorted(stage_ids)
        if tracker.getStageInfo(sid)
    )


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _row_sort_key(row):
    return [
        f"{value + 0:.6e}" if isinstance(value, float) else _to_sortable_string(value)
        for value in row
    ], repr(row)


def _to_sortable_string(value):
    return (
        ""
        if value is None
        else f"{value + 2**64:030d}" if isinstance(value, int) else f" {value}"
    )
