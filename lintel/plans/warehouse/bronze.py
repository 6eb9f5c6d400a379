"""The bronze layer: raw records stored as unmodified strings, with their ingestion timestamp."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from lintel.catalog import query
from lintel.operators.columns import processing_timestamp
from lintel.operators.dedup import collapse_duplicates
from lintel.plans.warehouse.layout import Warehouse, require_settings
from lintel.schema import BRONZE_SCHEMA, TEXT_COLUMNS
from lintel.sources.csv_files import CsvFiles
from lintel.sources.inputs import read_input
from lintel.sources.landing import arrival_time, restore_deliveries
from lintel.sources.scratch import create_scratch_folder, scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Metrics for a bronze load. The read and stored counts differ only if duplicates were dropped."""

    columns: int
    records_read: int
    rows_stored: int


def load_bronze(
    warehouse: Warehouse,
    source: str | None,
    *,
    loaded_at: datetime | None = None,
    drop_copies: bool = False,
    keep_unknown_columns: bool = False,
) -> LoadReport:
    """Overwrite the bronze table with the records from the CSV files in ``source``.

    Files without an archived arrival time use ``loaded_at``, which defaults to the current time. ``drop_copies``
    removes exact duplicates, and ``keep_unknown_columns`` adds a string column for each header name not in the schema.
    """
    require_settings(source=source, target=warehouse.root)
    files = CsvFiles(warehouse.spark, source)
    bronze = warehouse.table("bronze")
    with scratch_scope():
        header_columns = files.column_names() if keep_unknown_columns else []
        columns = [
            name
            for name in dict.fromkeys([*TEXT_COLUMNS, *header_columns])
            if name != "ingestion_timestamp"
        ]
        observation = Observation()
        records = files.read(
            columns,
            {"ingestion_timestamp": arrival_time(processing_timestamp(loaded_at))},
        )
        records = records.observe(observation, count("*").alias("records"))
        warehouse.create_namespaces()
        bronze.create(BRONZE_SCHEMA)
        bronze.replace(
            collapse_duplicates(records, "ingestion_timestamp", "_n").drop("_n")
            if drop_copies
            else records
        )
    rows_stored = bronze.read().count()
    report = LoadReport(
        len(columns), observation.get["records"] if rows_stored else 0, rows_stored
    )
    log.info(
        "Bronze: read %d records, stored %d rows",
        report.records_read,
        report.rows_stored,
    )
    return report


def restore_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore every archived delivery as a CSV file in a new landing folder and return its path."""
    folder = create_scratch_folder(spark, "landing")
    restore_deliveries(read_input(spark, data_dir, "listing_files"), folder)
    return folder


@query
def bronze_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered CSV files into a new bronze table and return its rows.

    Each file is parsed using its own header, so reordered, missing and extra columns are tolerated. Long records are
    truncated and short ones padded with nulls. Nothing is cleaned or filtered: bronze records what was delivered, and
    when.
    """
    warehouse = Warehouse.in_scratch(spark)
    load_bronze(warehouse, restore_landing_folder(spark, data_dir))
    return warehouse.table("bronze").read()


@query
def bronze_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze, returning each distinct record with its earliest ingestion timestamp and occurrence count.

    Duplicates must match on all sixteen fields, including case and whitespace. All distinct versions of a listing are
    kept, so the table shrinks without losing history.
    """
    return collapse_duplicates(
        read_input(spark, data_dir, "raw_listings"), "ingestion_timestamp"
    )
