"""Base classes for streaming jobs: change feed ingestion, checkpointing, and idempotent batch processing."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lintel.plans.incremental.increments import date_increments
from lintel.schema import UPDATE_SCHEMA
from lintel.session import session_settings
from lintel.sources.inputs import read_input
from lintel.sources.scratch import create_scratch_folder, scratch_scope, stage
from lintel.sources.tables import Table

log = logging.getLogger(__name__)

# Use RocksDB because state can outgrow the heap. Existing session settings take precedence over these defaults.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class StreamJob(ABC):
    """A job that streams from the ``source`` directory and stores its tables and checkpoint under ``path``."""

    files_per_batch: int | None = 10_000

    def __init__(self, spark: SparkSession, source: str, path: str):
        self.spark = spark
        self.source = source
        self.path = path

    @classmethod
    def in_scratch(cls, spark: SparkSession, **options):
        """Create the job with empty scratch source and target directories that last until the application exits."""
        return cls(
            spark,
            create_scratch_folder(spark, "feed"),
            create_scratch_folder(spark, "stream"),
            **options,
        )

    def start(self, **trigger) -> StreamingQuery:
        """Start the query from its checkpoint. ``trigger`` is passed to Spark, e.g. ``processingTime="1 minute"``."""
        defaults = {
            key: value
            for key, value in STATE_DEFAULTS.items()
            if self.spark.conf.get(key, None) is None
        }
        writer = self.writer().option("checkpointLocation", f"{self.path}/progress")
        with session_settings(self.spark, defaults):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def feed(self) -> DataFrame:
        """Read the change feed as a stream of Parquet files from ``source`` and its subdirectories."""
        options = {
            "recursiveFileLookup": True,
            "maxFilesPerTrigger": self.files_per_batch,
        }
        reader = self.spark.readStream.options(
            **{name: value for name, value in options.items() if value}
        )
        return reader.schema(UPDATE_SCHEMA).parquet(self.source)

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer with its sink configured."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""


class MergingJob(StreamJob):
    """A job that merges each micro-batch into stored tables, tagged with its batch ID so replays are idempotent."""

    def writer(self) -> DataStreamWriter:
        return self.stream().writeStream.foreachBatch(self._on_batch)

    def stream(self) -> DataFrame:
        """Return the streaming DataFrame to process in micro-batches."""
        return self.feed()

    def reduce(self, df: DataFrame) -> DataFrame:
        """Reduce the size of a micro-batch before it is staged."""
        return df

    @abstractmethod
    def apply(self, df: DataFrame, batch: str) -> None:
        """Apply a staged micro-batch to the target tables."""

    def _on_batch(self, df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply(stage(self.reduce(df), self.spark), f"batch-{batch_id}")


class DailyJob(MergingJob):
    """A job that requires complete delivery days, in order. Run it after a day has landed; it reads all new files.

    Late rows for an already processed day are excluded from the result. They are logged and stored in ``stragglers``.
    """

    files_per_batch = None

    def __init__(self, spark: SparkSession, source: str, path: str):
        super().__init__(spark, source, path)
        self.stragglers = Table(spark, f"{path}/stragglers")

    def open_days(
        self, df: DataFrame, table: Table, batch: str
    ) -> tuple[DataFrame, dict]:
        """Quarantine rows for days ``table`` has already processed. Return the rest and the updated table metadata."""
        min_date, max_date = df.agg(F.min("batch_date"), F.max("batch_date")).first()
        last_processed_day = table.notes().get("last_day", "")
        if min_date and min_date.isoformat() <= last_processed_day:
            is_late = col("batch_date") <= date.fromisoformat(last_processed_day)
            late_df = df.filter(is_late)
            df = df.filter(~is_late)
            self.stragglers.append(late_df, batch=batch)
            log.warning(
                "%d updates of finished days were set aside in %s",
                late_df.count(),
                self.stragglers.path,
            )
        return df, {
            "last_day": max(
                last_processed_day, max_date.isoformat() if max_date else ""
            )
        }


def deduplicate_before_shuffle(stream_df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, before any shuffle.

    Streaming ``dropDuplicates`` has no map-side deduplication, so all duplicates of a message would go to one task.
    """
    columns = stream_df.columns

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.Table.from_batches([batch]).group_by(
                columns, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


def replay_feed(job: StreamJob, data_dir: str, waves: int) -> DataFrame:
    """Replay the stored change feed in ``waves`` increments of whole days, running the job to completion for each."""
    for updates_df, increment_name in date_increments(
        read_input(job.spark, data_dir, "listing_updates"), waves
    ):
        updates_df.write.parquet(f"{job.source}/{increment_name}")
        job.catch_up()
    return job.read()
