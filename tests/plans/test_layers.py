"""Tests for the bronze, silver and gold layers, using synthetic listings and hand-computed expected values."""

from datetime import date, datetime

import pytest

from lintel.functions.money import PRICE_NOISE_WITH_SIGNS
from lintel.plans.quality.reconciliation import reconcile
from lintel.plans.reports.overview import rank_countries, summarize_prices_by_type
from lintel.plans.warehouse.bronze import LoadReport, load_bronze
from lintel.plans.warehouse.gold import (
    build_gold,
    read_gold_star,
    read_joined_star,
    create_gold_warehouse,
)
from lintel.plans.warehouse.layout import GOLD_TABLES, MissingSettingsError, Warehouse
from lintel.plans.warehouse.rules import ALL_DATE_FORMATS, DEFAULT_AS_OF, SilverRules
from lintel.plans.warehouse.silver import (
    build_silver,
    impute_listings,
    transform_to_silver,
)
from lintel.schema import ATTRIBUTE_COLUMNS, LOCATION_COLUMNS
from tests.helpers import assert_matches_sql, make_df, listing, collect_sorted

AS_OF = date(2026, 2, 1)
BUILT_AT = datetime(2026, 2, 1, 6, 30)
LISTINGS = [
    listing("renewed", price="1", ingestion_timestamp=datetime(2025, 1, 1)),
    listing(
        "renewed",
        property_type=" APT ",
        price="EUR 100,001",
        surface_m2="40",
        listing_date="02/01/2026",
    ),
    listing(
        "fractions",
        surface_m2="20.5",
        price="41000",
        year_built="",
        neighborhood="old town",
    ),
    listing(None, country="southland", year_built="1991", price="600000"),
    listing("too small", surface_m2="19.6", year_built="1991"),
    listing("future", listing_date="2026-02-02", year_built="2027"),
    listing("free", price="0"),
    listing("too large", surface_m2="1000.4"),
]


@pytest.fixture(scope="module")
def bronze(spark):
    return make_df(spark, "raw_listings", LISTINGS)


@pytest.fixture(scope="module")
def built(spark, bronze, tmp_path_factory):
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("warehouse")), {"gold": "marts"}
    )
    build_silver(
        warehouse, bronze, SilverRules(AS_OF), processed_at=BUILT_AT, keep_outliers=True
    )
    build_gold(warehouse, created_at=BUILT_AT)
    return warehouse


@pytest.fixture(scope="module")
def silver(built):
    return {row.listing_id: row for row in built.table("silver").read().collect()}


@pytest.fixture
def source(tmp_path):
    (tmp_path / "source").mkdir()
    (tmp_path / "source" / "a.csv").write_text(
        "LISTING_ID,price,Agent\n1,5,x\n1,5,x\n2\n"
    )
    return str(tmp_path / "source")


def test_reload_overwrites_bronze(spark, source, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    reports = [load_bronze(warehouse, source, loaded_at=BUILT_AT) for _ in range(2)]
    assert reports == [LoadReport(columns=16, records_read=3, rows_stored=3)] * 2
    bronze_rows = collect_sorted(
        warehouse.table("bronze").read(), "listing_id", "price", "ingestion_timestamp"
    )
    assert bronze_rows == [
        ("1", "5", BUILT_AT),
        ("1", "5", BUILT_AT),
        ("2", None, BUILT_AT),
    ]
    assert warehouse.folder("").names() == ["bronze", "gold", "silver"]


def test_bronze_can_deduplicate_and_keep_unknown_columns(spark, source, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert load_bronze(
        warehouse, source, drop_copies=True, keep_unknown_columns=True
    ) == LoadReport(17, 3, 2)
    assert collect_sorted(warehouse.table("bronze").read(), "listing_id", "agent") == [
        ("1", "x"),
        ("2", None),
    ]


def test_error_lists_all_missing_settings(spark):
    with pytest.raises(MissingSettingsError, match="source, target"):
        load_bronze(Warehouse(spark, None), " ")


def test_silver_cleans_latest_version(silver):
    row = silver["renewed"]
    assert (row.property_type, row.price, row.price_per_m2, row.days_on_market) == (
        "apartment",
        100001,
        2500.03,
        0,
    )


def test_metrics_use_unrounded_values(silver):
    row = silver["fractions"]
    assert (row.surface_m2, row.price_per_m2) == (21, 2000.0)
    assert (row.year_built, row.property_age) == (1991, 35.5)


def test_each_listing_is_routed_to_silver_or_outliers(built, silver):
    assert set(silver) == {"renewed", "fractions", None}
    assert collect_sorted(
        built.table("outliers").read(), "listing_id", "reasons", "negative_age"
    ) == [
        ("free", "price", False),
        ("future", "year_built,listing_date", True),
        ("too large", "surface_m2", False),
        ("too small", "surface_m2", False),
    ]


def test_all_null_columns_fall_back_to_constants(spark):
    minimal_attributes = {
        **dict.fromkeys(ATTRIBUTE_COLUMNS),
        "surface_m2": "50",
        "num_rooms": "2",
        "num_bathrooms": "1",
    }
    row = transform_to_silver(
        make_df(spark, "raw_listings", [listing(**minimal_attributes)]),
        SilverRules(AS_OF),
    ).first()
    assert (row.floor, row.year_built, row.price, row.listing_date, row.parking) == (
        0,
        2000,
        100_000,
        AS_OF,
        "NO",
    )
    assert {row.property_type, row.condition, row.heating_type} == {"unknown"}
    assert {row.country, row.city, row.neighborhood, row.energy_rating} == {"UNKNOWN"}


def test_single_column_deduplication_and_imputation_match_full_table(spark):
    tied_rows = [
        listing("tied", property_type="b", condition="a"),
        listing("tied", property_type="a", condition="b"),
    ]
    other_rows = [
        listing("gap", city="Brook", condition=""),
        listing("neighbour", city="Brook", condition="c"),
    ]
    imputed_df = impute_listings(
        make_df(spark, "raw_listings", tied_rows + other_rows),
        SilverRules(AS_OF),
        ["condition"],
    )
    assert collect_sorted(imputed_df, "listing_id", "condition") == [
        ("gap", "c"),
        ("neighbour", "c"),
        ("tied", "b"),
    ]


def test_alternative_rules_keep_earliest_version_and_parse_extra_formats(spark):
    earliest = listing(
        price="$90,000",
        listing_date="25.12.2025",
        ingestion_timestamp=datetime(2025, 12, 25),
    )
    rules = SilverRules(AS_OF, True, PRICE_NOISE_WITH_SIGNS, ALL_DATE_FORMATS)
    silver_df = transform_to_silver(
        make_df(spark, "raw_listings", [listing(), earliest]), rules
    )
    assert collect_sorted(silver_df, "price", "listing_date") == [
        (90_000, date(2025, 12, 25))
    ]


def test_same_city_name_is_aggregated_separately_per_country(built):
    assert collect_sorted(
        built.table("dim_location").read().drop("location_key", "created_at")
    ) == [
        ("Norland", "Avon", "Centre", 1, 2, 70500.5, 30.5),
        ("Norland", "Avon", "Old Town", 1, 2, 70500.5, 30.5),
        ("Southland", "Avon", "Centre", 1, 1, 600000.0, 100.0),
    ]


def test_star_join_returns_listings_with_non_null_ids(built):
    assert collect_sorted(
        read_joined_star(built),
        "listing_key",
        "price_segment",
        "time_key",
        "day_name",
        "is_weekend",
    ) == [
        ("fractions", "BUDGET", 20260110, "Sat", True),
        ("renewed", "MID", 20260201, "Sun", True),
    ]


def test_reports_run_on_gold_layer(built):
    assert collect_sorted(rank_countries(read_gold_star(built))) == [
        ("Norland", 2, 1),
        ("Southland", 1, 2),
    ]
    assert collect_sorted(summarize_prices_by_type(read_gold_star(built))) == [
        ("apartment", 1, 1, 100_001),
        ("house", 1, 1, 41_000),
    ]


def test_silver_and_gold_rows_have_build_timestamp(built, silver):
    timestamps = {
        row.created_at
        for name in GOLD_TABLES
        for row in built.table(name).read().collect()
    }
    assert timestamps | {row.processed_at for row in silver.values()} == {BUILT_AT}


def test_registered_tables_can_be_queried_under_their_namespace(spark, built):
    built.register()
    counts = spark.sql(
        "SELECT (SELECT count(*) FROM marts.dim_time), (SELECT count(*) FROM silver.listings)"
    )
    assert collect_sorted(counts) == [(2, 3)]


def test_reconciliation_detects_listings_missing_from_silver(spark, built, bronze):
    reconciliation_df = reconcile(
        built, bronze.union(make_df(spark, "raw_listings", [listing("loaded since")]))
    )
    assert collect_sorted(reconciliation_df.filter("NOT is_balanced")) == [
        ("listings", 8, 7, False)
    ]


def test_facts_and_locations_match_sql_and_have_consistent_join_keys(spark, any_dir):
    warehouse = create_gold_warehouse(
        spark, any_dir, DEFAULT_AS_OF, ["dim_location", "fact_listings"]
    )
    locations, facts = (
        warehouse.table(name).read().drop("created_at")
        for name in ("dim_location", "fact_listings")
    )
    assert_matches_sql(locations.drop("location_key"), "location_statistics", any_dir)
    joined_df = facts.join(locations, "location_key").select(
        "listing_key", *LOCATION_COLUMNS, *facts.columns[2:]
    )
    assert_matches_sql(joined_df, "fact_measures", any_dir)
