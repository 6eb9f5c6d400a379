"""Merge newly cleaned listings into an existing star schema."""

from __future__ import annotations

from datetime import date
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnull, lit, when, zeroifnull

from lintel.catalog import query
from lintel.functions.keys import surrogate_key
from lintel.operators.columns import processing_timestamp
from lintel.operators.dedup import first_per_key
from lintel.operators.joins import join_on
from lintel.plans.warehouse.gold import fact_table
from lintel.plans.warehouse.rules import DEFAULT_AS_OF, SilverRules
from lintel.plans.warehouse.silver import select_valid_listings, transform_to_silver
from lintel.schema import LOCATION_COLUMNS
from lintel.session import run_in_parallel
from lintel.sources.inputs import read_input
from lintel.sources.keyed_tables import KeyedTable
from lintel.sources.scratch import create_scratch_folder, scratch_scope, stage
from lintel.sources.tables import Table, create_scratch_table


def get_location_keys(dimension: DataFrame) -> DataFrame:
    """Return one surrogate key per location, taking the smallest if the dimension has duplicates."""
    return dimension.groupBy(*LOCATION_COLUMNS).agg(
        F.min("location_key").alias("location_key")
    )


def merge_locations(dimension: Table, silver: DataFrame) -> DataFrame:
    """Insert locations that have no key yet, and return the merge status of every source and target location.

    Existing rows are never updated, so foreign keys in earlier facts stay valid.
    """
    snapshot = dimension.read()
    existing = get_location_keys(snapshot).selectExpr(
        *LOCATION_COLUMNS, "location_key AS stored_key", "true AS is_stored"
    )
    incoming = silver.groupBy(*LOCATION_COLUMNS).agg(F.count("*").alias("new_listings"))
    locations = stage(join_on(existing, incoming, LOCATION_COLUMNS, "full"))
    inserts = _assign_surrogate_keys(
        locations.filter("stored_key IS NULL").select(*LOCATION_COLUMNS),
        snapshot.select("location_key"),
    )
    dimension.append(inserts.withColumn("created_at", processing_timestamp()))

    status = (
        when(isnull("is_stored"), "inserted")
        .when(isnull("new_listings"), "kept")
        .otherwise("matched")
    )
    return join_on(
        locations, get_location_keys(dimension.read()), LOCATION_COLUMNS
    ).select(
        *LOCATION_COLUMNS,
        "location_key",
        "stored_key",
        status.alias("status"),
        zeroifnull("new_listings").alias("new_listings"),
    )


def _assign_surrogate_keys(locations: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Assign hashed surrogate keys, rehashing until none collides with another new or existing key."""
    for attempt in count():
        keyed = locations.withColumn(
            "location_key", surrogate_key(*LOCATION_COLUMNS, attempt=attempt)
        )
        key_counts = (
            keyed.select("location_key")
            .union(existing_keys.distinct())
            .groupBy("location_key")
            .count()
        )
        if key_counts.filter("count > 1").isEmpty():
            return keyed


def bootstrap_facts(facts: KeyedTable, history: DataFrame) -> None:
    """Initialize the fact table from historical rows, deduplicated to the latest row per listing."""
    sort_keys = [
        "created_at",
        "price",
        "surface_m2",
        "time_key",
        "location_key",
        "property_key",
    ]
    latest = first_per_key(
        history.filter("listing_key IS NOT NULL"),
        ["listing_key"],
        list(map(desc, sort_keys)),
    )
    facts.replace(latest.withColumn("outcome", lit("kept")))


def merge_facts(
    facts: KeyedTable, locations: Table, silver: DataFrame, batch: str
) -> None:
    """Upsert silver's listings into the fact table. Locations are merged first to avoid orphaned facts."""
    if facts.has_applied(batch):
        return
    merge_locations(locations, silver)
    incoming = join_on(
        fact_table(silver, carrying=LOCATION_COLUMNS).drop("location_key"),
        get_location_keys(locations.read()),
        LOCATION_COLUMNS,
    )
    existing = facts.rows_for(silver.selectExpr("listing_id AS listing_key"))
    existing = existing.selectExpr("listing_key", "'updated' AS outcome")
    upserts = (
        incoming.filter("listing_key IS NOT NULL")
        .join(existing, "listing_key", "left")
        .select(
            "listing_key",
            "location_key",
            "property_key",
            col("time_key").cast("bigint"),
            "price",
            "surface_m2",
            processing_timestamp().alias("created_at"),
            coalesce("outcome", lit("inserted")).alias("outcome"),
        )
    )
    facts.upsert(upserts, batch=batch)


def _create_location_table(spark: SparkSession, data_dir: str) -> Table:
    locations = create_scratch_table(spark, "locations")
    locations.replace(read_input(spark, data_dir, "mart_locations"))
    return locations


@query
def dim_location_merge(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Merge silver's locations into a copy of the stored location dimension, and return each one's merge status.

    A location is ``matched``, ``inserted`` with a unique surrogate key, or ``kept`` if it has no listings in
    silver. Existing keys never change.
    """
    silver, locations = run_in_parallel(
        spark,
        lambda: select_valid_listings(
            read_input(spark, data_dir, "raw_listings"),
            SilverRules(as_of),
            LOCATION_COLUMNS,
        ),
        lambda: _create_location_table(spark, data_dir),
    )
    return merge_locations(locations, silver)


@query
def fact_merge(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Merge silver's facts into a copy of the stored fact table, and return each fact with its merge outcome.

    The result has one row per listing key: ``updated`` or ``inserted`` from silver, or ``kept`` from the
    historical data. Rows with a null key cannot be merged and are dropped.
    """
    facts = KeyedTable(spark, create_scratch_folder(spark, "facts"), ["listing_key"])
    locations = _create_location_table(spark, data_dir)
    with scratch_scope():
        silver, _ = run_in_parallel(
            spark,
            lambda: transform_to_silver(
                read_input(spark, data_dir, "raw_listings"), SilverRules(as_of)
            ),
            lambda: bootstrap_facts(facts, read_input(spark, data_dir, "mart_facts")),
        )
        merge_facts(facts, locations, silver, batch=f"silver-{as_of}")
    return facts.read().select(
        "listing_key", "location_key", "time_key", "price", "surface_m2", "outcome"
    )
