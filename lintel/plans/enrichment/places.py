"""Look up postal codes, coordinates, canonical city names and countries in the postal directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    collect_set,
    count,
    explode,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from lintel.catalog import query
from lintel.functions.geo import great_circle_km, is_valid_coordinate, to_cartesian_km
from lintel.functions.text import lower_case
from lintel.operators.dedup import first_per_key
from lintel.operators.joins import join_on, lookup
from lintel.operators.proximity import neighbours, fuzzy_join
from lintel.plans.warehouse.rules import DEFAULT_AS_OF, SilverRules
from lintel.plans.warehouse.silver import select_valid_listings
from lintel.schema import CITY, LOCATION_COLUMNS
from lintel.sources.inputs import read_input
from lintel.sources.scratch import stage
from lintel.sources.star import with_unit_price
from lintel.sources.tables import create_scratch_table

_COORDINATE_COLUMNS = ["latitude", "longitude"]


def geocode(locations: DataFrame, postal_places: DataFrame) -> DataFrame:
    """Return each location with its directory match count, postal codes and first valid coordinates."""
    join_keys = _normalized_join_keys(LOCATION_COLUMNS)
    valid_position = when(
        is_valid_coordinate(col("latitude"), col("longitude")),
        struct("place_id", *_COORDINATE_COLUMNS),
    )
    place_lookup = (
        postal_places.withColumns(join_keys)
        .groupBy(*join_keys)
        .agg(
            count("*").alias("matches"),
            _listed("postal_code").alias("postal_codes"),
            F.min(valid_position).alias("position"),
        )
    )
    return lookup(
        locations.withColumns(join_keys), place_lookup, list(join_keys)
    ).select(
        "location_key",
        *LOCATION_COLUMNS,
        zeroifnull("matches").alias("match_count"),
        "postal_codes",
        "position.latitude",
        "position.longitude",
    )


def repair_cities(
    listings: DataFrame, postal_places: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match each city spelling to the closest canonical name in its country, or in any country if that is unknown."""
    normalized_cols = [lower_case(name).alias(name) for name in CITY]
    canonical_names = (
        postal_places.select(*normalized_cols)
        .filter("city IS NOT NULL")
        .toDF("scope", "repaired_city")
    )
    countries = canonical_names.selectExpr("scope AS country", "scope").distinct()
    city_counts = (
        listings.groupBy(*CITY)
        .count()
        .groupBy(*normalized_cols)
        .agg(F.sum("count").alias("row_count"))
    )
    spellings = stage(
        lookup(city_counts.filter("city IS NOT NULL"), countries, ["country"]).fillna(
            "", "scope"
        )
    )

    # Index each canonical name under its country and under the empty scope, a wildcard for all countries.
    scoped_names = canonical_names.withColumn(
        "scope", explode(array("scope", lit("")))
    ).distinct()
    distinct_spellings = spellings.select("scope", "city").distinct()
    matches = fuzzy_join(
        distinct_spellings, "city", scoped_names, "repaired_city", ["scope"], max_edits
    )
    best_matches = first_per_key(
        matches, ["scope", "city"], ["distance", "repaired_city"]
    )
    return spellings.join(best_matches, ["scope", "city"], "left").select(
        *CITY, "row_count", "repaired_city", "distance"
    )


def find_country_mismatches(
    bronze: DataFrame, postal_places: DataFrame, rules: SilverRules
) -> DataFrame:
    """Return silver listings whose city the directory lists only in other countries, flagging imputed names."""
    silver = select_valid_listings(bronze, rules, CITY, source_suffix="_source")
    normalized_places = postal_places.select(
        *(lower_case(name).alias(f"_{name}") for name in CITY)
    ).dropna()
    city_countries = normalized_places.groupBy("_city").agg(
        sort_array(collect_set("_country")).alias("countries")
    )
    matched = lookup(
        silver.withColumns(_normalized_join_keys(CITY)),
        city_countries,
        ["_city"],
        "inner",
    )
    return matched.filter(~array_contains("countries", col("_country"))).select(
        "listing_id",
        *CITY,
        array_join("countries", ",").alias("known_countries"),
        *((col(f"{name}_source") != "given").alias(f"{name}_filled") for name in CITY),
    )


def aggregate_nearby_market(
    facts: DataFrame, geocoded: DataFrame, radius_km: float = 3.0
) -> DataFrame:
    """Compute the location count, listing count and price per square metre within ``radius_km`` of each location.

    Facts are pre-aggregated by coordinates before the proximity join. Euclidean distance never exceeds great-circle
    distance, so the Cartesian prefilter keeps every pair within the radius.
    """
    with_coordinates = geocoded.select("location_key", *_COORDINATE_COLUMNS).dropna()
    positions = stage(
        first_per_key(with_coordinates, ["location_key"], _COORDINATE_COLUMNS)
    )
    location_totals = (
        with_unit_price(facts)
        .groupBy("location_key")
        .agg(
            count("*").alias("listings"),
            F.sum("price").alias("price"),
            F.sum("surface_m2").alias("surface"),
        )
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("listings", "price", "surface"))
    with_totals = positions.join(location_totals, "location_key", "left")
    points = with_totals.groupBy(*_COORDINATE_COLUMNS).agg(
        count("*").alias("locations"), *sum_exprs
    )
    cartesian_coords = dict(zip("xyz", to_cartesian_km(*map(col, _COORDINATE_COLUMNS))))
    candidate_pairs = neighbours(
        stage(points.withColumns(cartesian_coords)),
        [],
        dict.fromkeys(cartesian_coords, radius_km),
    )

    distance_km = great_circle_km(
        *map(col, [*_COORDINATE_COLUMNS, "other.latitude", "other.longitude"])
    )
    nearby_stats = (
        candidate_pairs.filter(distance_km <= radius_km)
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(
            F.sum("other.locations").alias("nearby_locations"),
            zeroifnull(F.sum("other.listings")).alias("listing_count"),
            (F.sum("other.price") / F.sum("other.surface")).alias("unit_price"),
        )
    )
    return join_on(positions, nearby_stats, _COORDINATE_COLUMNS).drop(
        *_COORDINATE_COLUMNS
    )


def _normalized_join_keys(columns: Sequence[str]) -> dict[str, Column]:
    return {f"_{name}": lower_case(name) for name in columns}


def _listed(column: str) -> Column:
    return when(count(column) > 0, array_join(sort_array(collect_set(column)), ","))


def _load_geocoded_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocode(
        read_input(spark, data_dir, "mart_locations"),
        read_input(spark, data_dir, "postal_places"),
    )


@query
def dim_location_geocoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the location dimension enriched with postal codes and coordinates.

    Name matching ignores case and leading or trailing spaces. Each dimension row appears exactly once, regardless of
    how many directory entries it matches.
    """
    dimension = create_scratch_table(spark, "geocoded-locations")
    dimension.replace(_load_geocoded_locations(spark, data_dir))
    return dimension.read()


@query
def city_typo_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city spelling in bronze to the closest canonical name within an edit distance of two.

    ``distance`` is 0 for an exact match, and ``row_count`` is the number of rows a correction would affect. Spellings
    are aggregated before the fuzzy join, so its cost does not grow with the number of listings.
    """
    return repair_cities(
        read_input(spark, data_dir, "raw_listings"),
        read_input(spark, data_dir, "postal_places"),
    )


@query
def country_conflicts(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return silver listings whose city is not in their country, and whether either value was imputed.

    The silver layer imputes country and city independently, which can produce a combination that does not exist.
    Cities missing from the postal directory are skipped.
    """
    bronze, postal_places = (
        read_input(spark, data_dir, name) for name in ("raw_listings", "postal_places")
    )
    return find_country_mismatches(bronze, postal_places, SilverRules(as_of))


@query
def nearby_market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count and price per square metre within three kilometres of each location, ignoring borders.

    A small neighborhood has too few listings for a reliable price estimate, but the surrounding area may have enough.
    Locations without coordinates are excluded.
    """
    return aggregate_nearby_market(
        read_input(spark, data_dir, "mart_facts"),
        _load_geocoded_locations(spark, data_dir),
    )
