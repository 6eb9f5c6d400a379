"""Streaming jobs on the change feed: listing upserts, event deduplication, and cleaning with quarantine."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, sha2, struct, to_json, unhex, when
from pyspark.sql.streaming import DataStreamWriter

from lintel.catalog import query
from lintel.operators.bounds import violated_bounds
from lintel.operators.impute import FillValues
from lintel.operators.reshape import union_all
from lintel.plans.warehouse.rules import DEFAULT_AS_OF, TYPED_COLUMNS, SilverRules
from lintel.plans.warehouse.silver import typed_listings
from lintel.schema import (
    ATTRIBUTE_COLUMNS,
    BRONZE_COLUMNS,
    BRONZE_SCHEMA,
    NUMBER_COLUMNS,
)
from lintel.session import run_in_parallel
from lintel.sources.inputs import read_input
from lintel.sources.keyed_tables import KeyedTable
from lintel.sources.scratch import scratch_scope
from lintel.sources.tables import Table
from lintel.streaming.job import (
    MergingJob,
    StreamJob,
    replay_feed,
    deduplicate_before_shuffle,
)


class LatestListings(MergingJob):
    """Maintain the latest update and first-seen timestamp of every listing, including withdrawn ones."""

    def __init__(self, spark: SparkSession, source: str, path: str):
        super().__init__(spark, source, path)
        self.listings = KeyedTable(spark, f"{path}/listings", ["listing_id"])
        self.listings.create(
            f"{BRONZE_SCHEMA}, update_id bigint, is_withdrawn boolean, first_seen timestamp_ntz"
        )

    def stream(self) -> DataFrame:
        return self.feed().withColumn("first_seen", col("ingestion_timestamp"))

    def reduce(self, df: DataFrame) -> DataFrame:
        latest = F.max(
            struct(
                "ingestion_timestamp", "update_id", "is_withdrawn", *ATTRIBUTE_COLUMNS
            )
        )
        merged_df = df.groupBy("listing_id").agg(
            latest.alias("newest"), F.min("first_seen").alias("first_seen")
        )
        return merged_df.select("listing_id", "newest.*", "first_seen")

    def apply(self, df: DataFrame, batch: str) -> None:
        self.listings.upsert(
            self.reduce(self.listings.rows_for(df).unionByName(df)), batch=batch
        )

    def read(self) -> DataFrame:
        return self.listings.read()


class DeduplicatedChanges(StreamJob):
    """Deduplicate change events, regardless of how often or how late they are redelivered.

    Duplicates can arrive at any time, so no watermark can bound the state. To keep it small, only a SHA-256
    fingerprint is stored per event.
    """

    def writer(self) -> DataStreamWriter:
        changes = deduplicate_before_shuffle(
            self.feed().select(*BRONZE_COLUMNS, "is_withdrawn")
        )
        payload = to_json(
            array(*(col(name).cast("string") for name in changes.columns))
        )
        deduped_df = changes.withColumn(
            "fingerprint", unhex(sha2(payload, 256))
        ).dropDuplicates(["fingerprint"])
        return (
            deduped_df.drop("fingerprint")
            .writeStream.format("parquet")
            .option("path", f"{self.path}/changes")
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(f"{BRONZE_SCHEMA}, is_withdrawn boolean").parquet(
            f"{self.path}/changes"
        )


class CleanAndQuarantine(MergingJob):
    """Impute incoming listings with medians from the last full build and route them to a clean or quarantine table."""

    def __init__(self, spark: SparkSession, source: str, path: str, rules: SilverRules):
        super().__init__(spark, source, path)
        self.rules = rules
        self.imputer = rules.imputer.only(TYPED_COLUMNS)
        self.fill_values = Table(spark, f"{path}/fill_values")
        self.routes = {
            route: Table(spark, f"{path}/{route}") for route in ("clean", "quarantine")
        }

    def learn_fill_values(self, bronze_df: DataFrame) -> None:
        """Compute and save the bronze medians. The stream uses them from its next batch on and never updates them."""
        with scratch_scope():
            self.imputer.fit(
                typed_listings(bronze_df, self.rules, NUMBER_COLUMNS)
            ).save(self.fill_values)

    def stream(self) -> DataFrame:
        active_df = self.feed().filter("NOT is_withdrawn")
        return active_df.select(
            "update_id",
            "batch_date",
            "listing_id",
            "city",
            "property_type",
            *TYPED_COLUMNS,
        )

    def reduce(self, df: DataFrame) -> DataFrame:
        imputed_df = self.imputer.fill(
            self.rules.clean(df.distinct()), FillValues.load(self.fill_values)
        )
        reasons = violated_bounds(self.rules.bounds)
        route = when(reasons.isNull(), "clean").otherwise("quarantine")
        return imputed_df.withColumns({"route": route, "reasons": reasons})

    def apply(self, df: DataFrame, batch: str) -> None:
        """Append new events. Duplicates share a ``batch_date``, so only the batch's date range is checked for them."""
        min_date, max_date = df.agg(F.min("batch_date"), F.max("batch_date")).first()
        for table in self.routes.values():
            if table.exists():
                df = df.join(
                    table.read().filter(col("batch_date").between(min_date, max_date)),
                    "update_id",
                    "left_anti",
                )
        append_tasks = (
            partial(table.append, df.filter(col("route") == route), batch=batch)
            for route, table in self.routes.items()
        )
        run_in_parallel(self.spark, *append_tasks)

    def read(self) -> DataFrame:
        return union_all(table.read() for table in self.routes.values()).drop(
            "batch_date"
        )


@query
def stream_listing_upsert(
    spark: SparkSession, data_dir: str, waves: int = 3
) -> DataFrame:
    """Upsert the change feed into a table of each listing's latest version, and return that table.

    No watermark is used: a late-arriving update is always compared with the stored version and is discarded only if
    it is older.
    """
    return replay_feed(LatestListings.in_scratch(spark), data_dir, waves)


@query
def stream_dedup_updates(
    spark: SparkSession, data_dir: str, waves: int = 3
) -> DataFrame:
    """Stream the change feed into a deduplicated table, and return that table.

    Events are identified by payload and capture time, so duplicates redelivered under a new ID are also removed.
    """
    return replay_feed(DeduplicatedChanges.in_scratch(spark), data_dir, waves)


@query
def stream_clean_and_quarantine(
    spark: SparkSession, data_dir: str, waves: int = 3, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Apply the silver layer's numeric rules to the change feed, and return the clean and quarantined rows.

    Missing values are imputed with bronze medians, which are saved before the stream starts. Each event is routed
    once, and quarantined rows include their ``reasons``. Withdrawals are skipped.
    """
    job = CleanAndQuarantine.in_scratch(spark, rules=SilverRules(as_of))
    job.learn_fill_values(read_input(spark, data_dir, "raw_listings"))
    return replay_feed(job, data_dir, waves)
