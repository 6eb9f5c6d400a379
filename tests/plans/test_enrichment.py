"""Tests for the enrichment plans, using synthetic places and homes."""

from datetime import date, timedelta

from lintel.plans.enrichment.places import city_typo_repair
from lintel.plans.enrichment.relistings import resolve_homes
from lintel.sources.star import Star
from tests.helpers import (
    assert_same_rows,
    edit_distance,
    make_df,
    run_sql,
    collect_sorted,
)


def test_city_typo_repair_matches_brute_force(spark, any_dir):
    normalized_columns = "nullif(lower(trim(country, ' ')), '') AS land, nullif(lower(trim(city, ' ')), '') AS town"
    raw_cities, reference_cities = (
        run_sql(
            f"SELECT {normalized_columns}, count(*) FROM {table} WHERE town IS NOT NULL GROUP BY ALL",
            any_dir,
        )[1]
        for table in ("raw_listings", "postal_places")
    )

    def find_closest_city(country, city):
        candidates = {
            name
            for ref_country, name, _ in reference_cities
            if country and ref_country == country
        } or {name for _, name, _ in reference_cities}
        distance, name = (
            (0, city)
            if city in candidates
            else min((edit_distance(city, name), name) for name in candidates)
        )
        return (name, distance) if distance <= 2 else (None, None)

    expected = [
        (country, city, count, *find_closest_city(country, city))
        for country, city, count in raw_cities
    ]
    assert_same_rows(city_typo_repair(spark, any_dir).collect(), expected)


def test_links_relistings_transitively_within_inclusive_thresholds(spark):
    listings = {
        "a": (70, 0, 200_000.0),
        "b at every limit from a": (71, 60, 190_000.0),
        "c at every limit from b": (72, 120, 180_500.0),
        "too large": (74, 120, 180_500.0),
        "too late": (72, 181, 180_500.0),
        "too cheap": (72, 120, 171_474.0),
    }
    facts = [
        (key, 1, "home", day, price, surface)
        for key, (surface, day, price) in listings.items()
    ]
    star = Star(
        make_df(spark, "mart_facts", facts),
        make_df(spark, "mart_locations", []),
        make_df(spark, "mart_properties", [("home", "house", 70, 3, 1, 0, 1990)]),
        make_df(
            spark,
            "mart_dates",
            [(day, date(2022, 1, 1) + timedelta(day)) for day in range(200)],
        ),
    )
    home_keys = dict(collect_sorted(resolve_homes(star), "listing_key", "home_key"))
    assert home_keys == {key: key if key.startswith("too") else "a" for key in listings}
