"""Streaming ingestion of CSV files from the landing zone into the bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lintel.catalog import query
from lintel.plans.incremental.increments import date_increments
from lintel.schema import BRONZE_SCHEMA, TEXT_COLUMNS
from lintel.sources.csv_files import limit_file_listing_tasks
from lintel.sources.inputs import read_input
from lintel.sources.landing import (
    arrival_time,
    delivery_id,
    open_deliveries,
    restore_deliveries,
)
from lintel.sources.scratch import scratch_scope
from lintel.sources.tables import Table
from lintel.streaming.job import StreamJob


class CsvIngest(StreamJob):
    """Ingest each delivery exactly once. The stream only discovers new file paths; the batch reader parses them."""

    def __init__(self, spark: SparkSession, source: str, path: str):
        super().__init__(spark, source, path)
        self.bronze = Table(spark, f"{path}/raw_listings")
        self.bronze.create(f"file_id bigint, {BRONZE_SCHEMA}")

    def catch_up(self) -> None:
        with limit_file_listing_tasks(self.spark):
            super().catch_up()

    def writer(self) -> DataStreamWriter:
        files = (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .options(recursiveFileLookup=True, maxFilesPerTrigger=self.files_per_batch)
            .load(self.source)
        )
        return files.select("path").writeStream.foreachBatch(self._append)

    def read(self) -> DataFrame:
        return self.bronze.read()

    def _append(self, files: DataFrame, batch_id: int) -> None:
        if paths := [row.path for row in files.collect()]:
            lineage_columns = {
                "file_id": delivery_id(),
                "ingestion_timestamp": arrival_time(),
            }
            with scratch_scope():
                records = open_deliveries(self.spark, paths).read(
                    TEXT_COLUMNS, lineage_columns
                )
                self.bronze.append(records, batch=f"batch-{batch_id}")


@query
def stream_csv_ingest(spark: SparkSession, data_dir: str, waves: int = 3) -> DataFrame:
    """Replay archived deliveries in ``waves`` increments, restarting the stream for each, and return the bronze rows.

    The result matches a full load, with the delivery ID added to each row. Redelivered files are appended again.
    """
    job = CsvIngest.in_scratch(spark)
    for files, _ in date_increments(
        read_input(spark, data_dir, "listing_files"), waves, "received_at"
    ):
        restore_deliveries(files, job.source)
        job.catch_up()
    return job.read()
