"""Streaming metrics and alerts from the change feed: city activity, price drops, and late-arriving updates."""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    lit,
    sequence,
    when,
)

from lintel.catalog import query
from lintel.functions.money import parse_price
from lintel.functions.text import is_blank, lower_case
from lintel.operators.joins import join_on
from lintel.operators.sequences import in_sequence
from lintel.operators.skew import Groups
from lintel.schema import UPDATE_SCHEMA
from lintel.sources.keyed_tables import KeyedTable
from lintel.sources.scratch import stage
from lintel.sources.tables import Table
from lintel.streaming.job import DailyJob, MergingJob, replay_feed


class CityActivity(MergingJob):
    """Count updates and withdrawals per city in sliding event-time windows of whole days.

    Duplicates of a message share its delivery day, so a batch is deduplicated only against the IDs counted in its own
    date range. There is no watermark: files may mix days and arrive out of order without losing updates.
    """

    window_days = 7
    max_delay_days = 14

    def __init__(self, spark: SparkSession, source: str, path: str):
        super().__init__(spark, source, path)
        self.windows = KeyedTable(spark, f"{path}/windows", ["window_start", "city"])
        self.windows.create(
            "window_start date, city string, update_count bigint, withdrawal_count bigint"
        )
        self.counted = Table(spark, f"{path}/counted")
        self.counted.create("update_id bigint, batch_date date")

    def stream(self) -> DataFrame:
        event_date = col("ingestion_timestamp").cast("date")
        on_time_df = self.feed().filter(
            datediff("batch_date", event_date) <= self.max_delay_days
        )
        city = lower_case("city").alias("city")
        return on_time_df.select(
            "update_id", "batch_date", "is_withdrawn", event_date.alias("day"), city
        )

    def reduce(self, df: DataFrame) -> DataFrame:
        return df.distinct()

    def apply(self, df: DataFrame, batch: str) -> None:
        """Upsert the window counts. IDs are written last, so a retry after a crash sees the same updates as new."""
        start, end = df.agg(F.min("batch_date"), F.max("batch_date")).first()
        new_df = df.join(
            self.counted.read().filter(col("batch_date").between(start, end)),
            "update_id",
            "left_anti",
        )
        daily_df = new_df.groupBy("day", "city").agg(
            count("*").alias("update_count"),
            count_if("is_withdrawn").alias("withdrawal_count"),
        )
        window_starts = explode(
            sequence(date_sub("day", self.window_days - 1), col("day"))
        )
        counts_df = stage(
            self._add_up(daily_df.withColumn("window_start", window_starts))
        )
        self.windows.upsert(
            self._add_up(self.windows.rows_for(counts_df).unionByName(counts_df)),
            batch=batch,
        )
        self.counted.append(
            new_df.select("update_id", "batch_date").sortWithinPartitions("batch_date"),
            batch=batch,
        )

    def read(self) -> DataFrame:
        return self.windows.read()

    def _add_up(self, counts_df: DataFrame) -> DataFrame:
        totals = (
            F.sum(name).alias(name) for name in ("update_count", "withdrawal_count")
        )
        return counts_df.groupBy(*self.windows.keys).agg(*totals)


class PriceDropAlerts(DailyJob):
    """Emit an alert when a listing's price is at most ``price_ratio`` times its previous price.

    Updates with an event time before the listing's last accepted update are skipped. Each day is processed in
    event-time order, so this check depends only on previous days and needs no row-by-row iteration per listing.
    """

    price_ratio = Fraction(19, 20)

    def __init__(self, spark: SparkSession, source: str, path: str):
        super().__init__(spark, source, path)
        base_schema = (
            "update_id bigint, listing_id string, ingestion_timestamp timestamp_ntz"
        )
        self.alerts = Table(spark, f"{path}/alerts")
        self.alerts.create(f"{base_schema}, old_price double, new_price double")
        self.last_prices = KeyedTable(spark, f"{path}/last_prices", ["listing_id"])
        self.last_prices.create(f"{base_schema}, batch_date date, new_price double")

    def stream(self) -> DataFrame:
        active_df = self.feed().filter(~col("is_withdrawn") & ~is_blank("listing_id"))
        price = parse_price(col("price")).alias("new_price")
        return active_df.select(
            "update_id", "listing_id", "ingestion_timestamp", "batch_date", price
        )

    def reduce(self, df: DataFrame) -> DataFrame:
        return df.filter("new_price > 0").distinct()

    def apply(self, df: DataFrame, batch: str) -> None:
        if self.last_prices.has_applied(batch):
            return
        df, notes = self.open_days(df, self.last_prices.stored, batch)
        prices_df = self.last_prices.rows_for(df).unionByName(df)
        prior_days = (
            Window.partitionBy("listing_id")
            .orderBy("batch_date")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        high_watermarks_df = prices_df.groupBy("listing_id", "batch_date").agg(
            F.max(F.max("ingestion_timestamp")).over(prior_days).alias("reached")
        )
        joined_df = join_on(prices_df, high_watermarks_df, ["listing_id", "batch_date"])
        accepted_df = stage(
            in_sequence(
                joined_df.filter(
                    "reached IS NULL OR ingestion_timestamp >= reached"
                ).drop("reached"),
                Groups.measure(df, ["listing_id"]),
                ["batch_date", "ingestion_timestamp", "update_id"],
                previous={"old_price": "new_price"},
                following={"next_update": "update_id"},
            )
        )
        is_drop = (
            col("new_price") * self.price_ratio.denominator
            <= col("old_price") * self.price_ratio.numerator
        )
        self.alerts.append(
            accepted_df.filter(is_drop).drop("batch_date", "next_update"), batch=batch
        )
        self.last_prices.upsert(
            accepted_df.filter("next_update IS NULL").select(*df.columns),
            batch=batch,
            notes=notes,
        )

    def read(self) -> DataFrame:
        return self.alerts.read()


class LateArrivals(DailyJob):
    """Count late updates per delivery day, relative to prior days' max event time, and store them for backfill."""

    tolerance = timedelta(hours=48)

    def __init__(self, spark: SparkSession, source: str, path: str):
        super().__init__(spark, source, path)
        self.late_updates = Table(spark, f"{path}/late_updates")
        self.late_updates.create(UPDATE_SCHEMA)
        self.days = Table(spark, f"{path}/days")
        self.days.create(
            "batch_date date, cutoff timestamp_ntz, update_count bigint, late_count bigint, "
            "oldest_late timestamp_ntz, newest timestamp_ntz"
        )

    def reduce(self, df: DataFrame) -> DataFrame:
        return df.distinct()

    def apply(self, df: DataFrame, batch: str) -> None:
        if self.days.has_applied(batch):
            return
        df, notes = self.open_days(df, self.days, batch)
        event_time = col("ingestion_timestamp")
        daily_max_df = df.groupBy("batch_date").agg(F.max(event_time).alias("newest"))
        prior_days = Window.orderBy("batch_date").rowsBetween(
            Window.unboundedPreceding, -1
        )
        cutoffs_df = daily_max_df.union(
            self.days.read().select(*daily_max_df.columns)
        ).select(
            "batch_date",
            (F.max("newest").over(prior_days) - lit(self.tolerance)).alias("cutoff"),
        )
        joined_df = df.join(stage(cutoffs_df), "batch_date")
        is_late = event_time < col("cutoff")
        summary_df = joined_df.groupBy("batch_date", "cutoff").agg(
            count("*").alias("update_count"),
            count_if(is_late).alias("late_count"),
            F.min(when(is_late, event_time)).alias("oldest_late"),
            F.max(event_time).alias("newest"),
        )
        self.late_updates.append(joined_df.filter(is_late).drop("cutoff"), batch=batch)
        self.days.append(summary_df, batch=batch, notes=notes)

    def read(self) -> DataFrame:
        return self.days.read().drop("newest")


@query
def stream_city_activity(
    spark: SparkSession, data_dir: str, waves: int = 3
) -> DataFrame:
    """Stream the change feed and return update and withdrawal counts per city over seven-day sliding windows.

    A window starts every midnight. Updates delivered more than two weeks after their event time are excluded,
    so older windows are final.
    """
    return replay_feed(CityActivity.in_scratch(spark), data_dir, waves)


@query
def stream_price_drop_alerts(
    spark: SparkSession, data_dir: str, waves: int = 3
) -> DataFrame:
    """Stream the change feed and return alerts for price drops of five percent or more.

    Each listing's latest price is persisted across batches. Withdrawals and updates with a missing listing ID or an
    unparseable price are skipped. Alerts are never retracted.
    """
    return replay_feed(PriceDropAlerts.in_scratch(spark), data_dir, waves)


@query
def stream_late_arrivals(
    spark: SparkSession, data_dir: str, waves: int = 3
) -> DataFrame:
    """Stream the change feed and return the number of late updates for each delivery day.

    An update is late if its event time is more than 48 hours before the maximum event time of previous days. A 48-hour
    watermark would drop these updates, so they are also stored in a separate table.
    """
    return replay_feed(LateArrivals.in_scratch(spark), data_dir, waves)
