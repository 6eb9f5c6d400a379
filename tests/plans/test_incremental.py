"""Tests for late-arriving, replayed and interrupted incremental loads, using synthetic listings and files."""

import os
from datetime import date

import pytest

from lintel.functions.keys import surrogate_key
from lintel.plans.incremental.clustering import write_partitioned_by_month
from lintel.plans.incremental.star_merge import (
    dim_location_merge,
    fact_merge,
    merge_locations,
)
from lintel.plans.warehouse.rules import DEFAULT_AS_OF, SilverRules
from lintel.schema import LOCATION_COLUMNS
from lintel.sources.inputs import read_input
from lintel.sources.tables import Table
from tests.helpers import assert_matches_sql, make_df, listing, collect_sorted, update

RULES = SilverRules(DEFAULT_AS_OF)


@pytest.fixture
def bronze(spark):
    return lambda *rows: make_df(spark, "raw_listings", rows)


@pytest.fixture
def feed(spark):
    return lambda *rows: make_df(spark, "listing_updates", rows)


def test_merge_locations_avoids_key_collisions_and_is_idempotent(spark, tmp_path):
    new_locations = make_df(
        spark, "country string, city string, neighborhood string", [("N", "New", "X")]
    )
    (colliding_key,) = new_locations.select(surrogate_key(*LOCATION_COLUMNS)).first()
    dimension = Table(spark, tmp_path)
    dimension.replace(
        make_df(spark, "mart_locations", [(colliding_key, "N", "Old", None)])
    )
    first_run, second_run = (
        dict(
            collect_sorted(
                merge_locations(dimension, new_locations), "city", "location_key"
            )
        )
        for _ in range(2)
    )
    assert first_run == second_run
    assert first_run["Old"] == colliding_key and first_run["New"] not in (
        colliding_key,
        None,
    )
    assert dimension.read().count() == 2


def test_merged_locations_and_facts_match_sql_except_for_new_keys(spark, any_dir):
    locations = dim_location_merge(spark, any_dir)
    assert_matches_sql(locations.drop("location_key"), "merged_locations", any_dir)
    assert locations.filter(
        "location_key <> stored_key OR location_key IS NULL"
    ).isEmpty()
    new_keys = [
        row.location_key for row in locations.filter("stored_key IS NULL").collect()
    ]
    stored_keys = {
        row.location_key
        for row in read_input(spark, any_dir, "mart_locations").collect()
    }
    assert len(set(new_keys) - stored_keys) == len(new_keys) > 0

    facts = fact_merge(spark, any_dir)
    new_keys_df = make_df(
        spark, "location_key bigint, is_new boolean", [(key, True) for key in new_keys]
    )
    masked_facts = facts.join(new_keys_df, "location_key", "left").selectExpr(
        "listing_key",
        "IF(is_new, NULL, location_key) AS location_key",
        *facts.columns[2:],
    )
    assert_matches_sql(masked_facts, "merged_facts", any_dir)


def test_files_are_partitioned_by_month_and_sorted_by_location(spark, tmp_path):
    facts = spark.range(3000).selectExpr(
        "make_date(2023, 1 + id % 3, 1) AS month_start", "id * 7 % 50 AS location_key"
    )
    write_partitioned_by_month(Table(spark, tmp_path), facts)
    files = list(tmp_path.rglob("*.parquet"))
    assert {file.parent.name for file in files} == {
        f"month_start=2023-0{month}-01" for month in (1, 2, 3)
    }
    for file in files:
        keys = [row.location_key for row in spark.read.parquet(str(file)).collect()]
        assert keys == sorted(keys)
