"""Propagate daily changes through silver to all four star schema tables, matching a full rebuild.

Silver's changes are applied row by row to the facts and properties. The two small dimensions are rebuilt from exact
totals per neighborhood and per day. Each change updates these totals by adding its new row and retracting the old one.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lintel.catalog import query
from lintel.functions.exact_sums import from_units, to_units, unit_exponent
from lintel.operators.columns import processing_timestamp
from lintel.operators.joins import join_on
from lintel.plans.incremental.increments import date_increments
from lintel.plans.incremental.silver import IncrementalSilver
from lintel.plans.warehouse.gold import (
    fact_table,
    build_locations_from_totals,
    property_dimension,
    time_dimension,
)
from lintel.plans.warehouse.rules import DEFAULT_AS_OF, SilverRules
from lintel.schema import LOCATION_COLUMNS
from lintel.session import run_in_parallel
from lintel.sources.buckets import force_bucketed_scan
from lintel.sources.inputs import read_input
from lintel.sources.keyed_tables import KEY_HASH, RETIRED, KeyedTable
from lintel.sources.scratch import create_scratch_folder, scratch_scope, stage
from lintel.sources.tables import Table


class IncrementalStar:
    """Silver and the four gold tables, stored under one directory.

    Readers get a consistent snapshot through ``release``, which records the table versions in one commit per batch.
    """

    def __init__(self, spark: SparkSession, path: str, rules: SilverRules):
        self.spark = spark
        self.source = IncrementalSilver(spark, f"{path}/silver", rules)
        self.facts = KeyedTable(spark, f"{path}/gold/fact_listings", ["listing_key"])
        self.properties = KeyedTable(
            spark, f"{path}/gold/dim_property", ["property_key"]
        )
        self.locations = Table(spark, f"{path}/gold/dim_location")
        self.days = Table(spark, f"{path}/gold/dim_time")
        self.place_totals = Table(spark, f"{path}/gold/_place_totals")
        self.day_totals = Table(spark, f"{path}/gold/_day_totals")
        self.release = Table(spark, f"{path}/gold/_published")

    def start(self, bronze: DataFrame) -> None:
        """Run a full build of all tables. This is the only time bronze is read."""
        self.source.start(bronze)
        silver = self.source.silver.read_hashed()
        deltas = silver.withColumn("listings", lit(1))
        with force_bucketed_scan(self.spark):
            run_in_parallel(
                self.spark,
                partial(
                    self.facts.replace, _with_created_at(fact_table(silver, [KEY_HASH]))
                ),
                partial(
                    self.properties.replace,
                    _with_created_at(property_dimension(silver, [KEY_HASH])),
                ),
                partial(
                    self.place_totals.replace,
                    _aggregate_by_location(_compute_price_deltas(deltas)),
                ),
                partial(self.day_totals.replace, _aggregate_by_day(deltas)),
            )
        self._publish()

    def merge(self, updates: DataFrame, batch: str) -> None:
        """Apply a batch to silver and gold. A retry runs only the unfinished steps, and a replay is a no-op."""
        self._follow_silver()
        for _ in self.source.merge_steps(updates, batch):
            self._follow_silver()

    def tables(self) -> dict[str, DataFrame]:
        """Return the four gold tables as of the last published batch."""
        versions = self.release.notes()
        return {name: table.read(versions[name]) for name, table in self._gold.items()}

    def read(self) -> DataFrame:
        """Return the facts with their main dimension attributes. Outer joins expose unreferenced dimension rows."""
        facts, properties, locations, days = (
            table.drop("created_at") for table in self.tables().values()
        )
        joined = join_on(facts, properties.drop("surface_m2"), ["property_key"], "full")
        for key, dimension in {"location_key": locations, "time_key": days}.items():
            # Full outer joins get no broadcast or skew handling, and one location may hold a third of the facts.
            unmatched = dimension.join(facts.select(key).distinct(), key, "left_anti")
            joined = joined.join(dimension, key, "left").unionByName(
                unmatched, allowMissingColumns=True
            )
        return joined.select(
            *("listing_key", "price", "surface_m2", "price_segment", "days_on_market"),
            *(
                *LOCATION_COLUMNS,
                "listing_count_neighborhood",
                "listing_count_city",
                "avg_price_city",
            ),
            *("property_type", "num_rooms", "condition", "energy_rating"),
            *("listing_date", "is_weekend"),
        )

    @property
    def _gold(self) -> dict[str, KeyedTable | Table]:
        keyed_tables = {"fact_listings": self.facts, "dim_property": self.properties}
        return {**keyed_tables, "dim_location": self.locations, "dim_time": self.days}

    def _follow_silver(self) -> None:
        """Apply silver's latest batch to gold, unless it is already published."""
        silver = self.source.silver
        published = self.release.notes()
        if (batch := silver.stored.last_batch()) in (None, published.get("batch")):
            return
        changes = silver.last_changes()
        upserts = changes.filter(~col(RETIRED)).drop(RETIRED)
        deletes = changes.filter(RETIRED)
        with scratch_scope():
            retractions = silver.rows_for(changes, published["silver"]).withColumn(
                "listings", lit(-1)
            )
            deltas = upserts.withColumn("listings", lit(1)).unionByName(retractions)
            deltas = stage(
                deltas.select(
                    *LOCATION_COLUMNS, "listing_date", "price", "surface_m2", "listings"
                )
            )
            location_totals = _aggregate_by_location(
                self.place_totals.read().unionByName(_compute_price_deltas(deltas))
            )
            day_totals = _aggregate_by_day(
                self.day_totals.read().union(deltas.select("listing_date", "listings"))
            )
            run_in_parallel(
                self.spark,
                *(
                    partial(
                        table.upsert,
                        _with_created_at(transform(upserts)),
                        removing=transform(deletes),
                        batch=batch,
                    )
                    for table, transform in (
                        (self.facts, fact_table),
                        (self.properties, property_dimension),
                    )
                ),
                partial(self.place_totals.rewrite, location_totals, batch=batch),
                partial(self.day_totals.rewrite, day_totals, batch=batch),
            )
        self._publish()

    def _publish(self) -> None:
        neighborhood_totals = (
            self.place_totals.read()
            .groupBy(*LOCATION_COLUMNS)
            .agg(
                F.sum("listings").alias("listing_count_neighborhood"),
                F.sum(from_units(col("units"), col("exponent"))).alias("price"),
                F.sum("surface").alias("surface"),
            )
        )
        run_in_parallel(
            self.spark,
            partial(
                self.locations.replace,
                _with_created_at(build_locations_from_totals(neighborhood_totals)),
            ),
            partial(
                self.days.replace,
                _with_created_at(time_dimension(self.day_totals.read())),
            ),
        )
        silver = self.source.silver
        versions = {name: table.version for name, table in self._gold.items()}
        self.release.annotate(
            {**versions, "silver": silver.version, "batch": silver.stored.last_batch()}
        )


def _with_created_at(df: DataFrame) -> DataFrame:
    return df.withColumn("created_at", processing_timestamp())


def _compute_price_deltas(df: DataFrame) -> DataFrame:
    """Return each row's delta to its neighborhood's totals. A ``listings`` value of -1 is a retraction."""
    sign = col("listings")
    exponent = unit_exponent(col("price"))
    measures = {
        "units": to_units(col("price") * sign, exponent),
        "surface": col("surface_m2") * sign,
    }
    return df.withColumns({"exponent": exponent, **measures}).select(
        *LOCATION_COLUMNS, "exponent", "listings", *measures
    )


def _aggregate_by_location(deltas: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("listings", "units", "surface"))
    return (
        deltas.groupBy(*LOCATION_COLUMNS, "exponent")
        .agg(*totals)
        .filter("listings <> 0")
    )


def _aggregate_by_day(deltas: DataFrame) -> DataFrame:
    return (
        deltas.groupBy("listing_date")
        .agg(F.sum("listings").alias("listings"))
        .filter("listings <> 0")
    )


@query
def warehouse_daily_refresh(
    spark: SparkSession, data_dir: str, increments: int = 2, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build silver and gold, apply the change feed in ``increments`` batches, and return the joined star schema.

    Deletes in silver propagate to the facts and properties, and locations and days without listings are dropped from
    their dimensions. Counts, averages and imputed values are updated. Each batch is published to all four tables atomically.
    """
    star = IncrementalStar(
        spark, create_scratch_folder(spark, "star"), SilverRules(as_of)
    )
    star.start(read_input(spark, data_dir, "raw_listings"))
    for updates, batch in date_increments(
        read_input(spark, data_dir, "listing_updates"), increments
    ):
        star.merge(updates, batch)
    return star.read()
