"""Incremental bronze ingestion: load only new deliveries, with a redelivered file replacing its earlier records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, struct

from lintel.catalog import query
from lintel.operators.dedup import first_per_key
from lintel.plans.incremental.increments import date_increments
from lintel.schema import BRONZE_SCHEMA, TEXT_COLUMNS
from lintel.sources.inputs import read_input
from lintel.sources.keyed_tables import KeyedTable
from lintel.sources.landing import (
    arrival_time,
    delivery_id,
    list_deliveries,
    open_deliveries,
    restore_deliveries,
)
from lintel.sources.scratch import create_scratch_folder, scratch_scope, stage
from lintel.sources.tables import Table


class IncrementalBronze:
    """A bronze table that tracks each row's source file, and a ledger of processed deliveries.

    Rows are upserted by file name before the ledger is written, so retries are idempotent. If a run fails between the
    two writes, the next run reprocesses the same files and overwrites their rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.rows = KeyedTable(
            spark, f"{path}/raw_listings", ["file_name"], bucketed=False
        )
        self.ledger = Table(spark, f"{path}/ledger")

    def load(self, source_dir: str, files_per_batch: int = 10_000) -> int:
        """Load all deliveries in ``source_dir`` that are not in the ledger, and return their count."""
        self.rows.create(f"file_id bigint, file_name string, {BRONZE_SCHEMA}")
        self.ledger.create(
            "file_id bigint, file_name string, received_at timestamp_ntz"
        )
        deliveries = list_deliveries(self.spark, source_dir)
        total = 0
        while True:
            with scratch_scope():
                loaded_count = self._load_step(deliveries, files_per_batch)
            total += loaded_count
            if loaded_count < files_per_batch:
                return total

    def summary(self) -> DataFrame:
        """Return the latest delivery ID and the delivery, row and distinct listing counts for each file name."""
        delivery_stats = (
            self.ledger.read()
            .groupBy("file_name")
            .agg(
                F.max(struct("received_at", "file_id"))["file_id"].alias("file_id"),
                F.count("*").alias("deliveries"),
            )
        )
        counts = {
            "rows_stored": F.count("*"),
            "distinct_listings": count_distinct("listing_id"),
        }
        row_stats = (
            self.rows.read()
            .groupBy("file_name")
            .agg(*(count.alias(name) for name, count in counts.items()))
        )
        return delivery_stats.join(row_stats, "file_name", "left").fillna(
            0, list(counts)
        )

    def _load_step(self, deliveries: DataFrame, files_per_batch: int) -> int:
        """Load the next batch of new deliveries. Its size is capped because the reader takes the paths as a list."""
        ledger = self.ledger.read()
        pending = stage(
            deliveries.join(ledger, "file_id", "left_anti")
            .orderBy("received_at")
            .limit(files_per_batch)
        )
        if not (count := pending.count()):
            return 0
        combined = pending.unionByName(ledger, allowMissingColumns=True)
        latest = first_per_key(
            combined, ["file_name"], [desc("received_at"), desc("file_id")]
        )
        to_load = stage(latest.filter("path IS NOT NULL"))
        if paths := [row.path for row in to_load.select("path").collect()]:
            metadata_columns = {
                "file_id": delivery_id(),
                "ingestion_timestamp": arrival_time(),
            }
            records = open_deliveries(self.spark, paths).read(
                TEXT_COLUMNS, metadata_columns
            )
            self.rows.upsert(
                records.join(to_load.select("file_id", "file_name"), "file_id"),
                removing=to_load,
            )
        self.ledger.append(pending.drop("path"))
        return count


@query
def bronze_incremental_load(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Replay the archived deliveries over several loader ``runs`` and summarize the resulting bronze table.

    Each run reads only the files missing from the ledger. When deliveries share a file name, the most recently
    received one is kept, regardless of which run loads it.
    """
    landing_dir = create_scratch_folder(spark, "landing")
    bronze = IncrementalBronze(spark, create_scratch_folder(spark, "bronze"))
    for files, _ in date_increments(
        read_input(spark, data_dir, "listing_files"), runs, "received_at"
    ):
        restore_deliveries(files, landing_dir)
        bronze.load(landing_dir)
    return bronze.summary()
