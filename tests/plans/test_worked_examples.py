"""Test reports and audits on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from lintel.catalog import queries
from lintel.schema import TEXT_COLUMNS
from tests.awkward_tables import write_tables
from tests.helpers import assert_same_rows, listing

DAY = date(2022, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: queries()[name](
        spark, write_tables(tmp_path, tables)
    ).collect()


def offer(unit_price, neighborhood="a", day=DAY, surface=1, **property_fields):
    return {
        "price": float(unit_price * surface),
        "surface_m2": surface,
        "place": neighborhood,
        "day": day,
        "home": property_fields,
    }


def star(*offers):
    """Build the four star schema tables for offers in one city. Neighborhood names must be single letters."""
    facts, properties = [], []
    for n, row in enumerate(offers):
        foreign_keys = {
            "location_key": ord(row["place"]),
            "time_key": row["day"].toordinal(),
        }
        facts.append(
            {**row, **foreign_keys, "listing_key": str(n), "property_key": str(n)}
        )
        properties.append(
            {"property_key": str(n), "property_type": "house", **row["home"]}
        )
    return {
        "mart_facts": facts,
        "mart_properties": properties,
        "mart_locations": [
            (ord(neighborhood), "N", "Avon", neighborhood)
            for neighborhood in {row["place"] for row in offers}
        ],
        "mart_dates": [
            (day.toordinal(), day) for day in {row["day"] for row in offers}
        ],
    }


def test_price_trend_ratio_is_null_when_comparison_month_is_missing(run):
    months = [DAY, date(2022, 2, 1), date(2022, 4, 1), date(2023, 1, 1)]
    offers = [
        offer(10),
        offer(30),
        *(offer(price, day=day) for price, day in zip((30, 40, 50), months[1:])),
    ]
    assert_same_rows(
        [row[2:] for row in run("monthly_price_trend", **star(*offers))],
        zip(
            months,
            (2, 1, 1, 1),
            (20.0, 30.0, 40.0, 50.0),
            (None, 1.5, None, None),
            (None, None, None, 2.5),
        ),
    )


def test_rolling_window_includes_exactly_89_preceding_days(run):
    offers = [
        offer(10, surface=3),
        offer(50, day=DAY + timedelta(89)),
        offer(70, day=DAY + timedelta(90)),
    ]
    rows = sorted(run("rolling_unit_price", **star(*offers)))
    assert [row[3:] for row in rows] == [(1, 1, 10), (1, 2, 20), (1, 2, 60)]


def test_neighborhood_ranking_requires_five_listings_and_breaks_ties_by_name(run):
    offers = [
        offer(price, neighborhood)
        for neighborhood, price in {"a": 1, "b": 5, "c": 9, "d": 5}.items()
    ] * 5
    rows = sorted(run("top_neighborhoods", **star(*offers, *[offer(99, "e")] * 4)))
    assert [row[2:] for row in rows] == [(1, "c", 5, 9), (2, "b", 5, 5), (3, "d", 5, 5)]


def test_rollup_computes_medians_from_listings_at_every_level(run):
    rows = run(
        "market_rollup",
        **star(offer(1), offer(2), offer(3), offer(17, "b", surface=2), offer(0, "b")),
    )
    assert {(row.geo_level, row.neighborhood): row[4:] for row in rows} == {
        **{(level, None): (4, 10, 2.5, 2.5) for level in ("total", "country", "city")},
        ("neighborhood", "a"): (3, 2, 2, 2),
        ("neighborhood", "b"): (1, 34, 34, 17),
    }


def test_price_premium_requires_peer_group_of_at_least_three(run):
    peers = [offer(8, parking="NO"), offer(10, parking="NO"), offer(15, parking="YES")]
    rows = run(
        "feature_price_premium",
        **star(*peers, offer(1, "b", parking="YES"), offer(99, "b")),
    )
    assert_same_rows(
        [row[1:] for row in rows if row.feature == "parking"],
        [("NO", 2, 0.9), ("YES", 1, 1.5)],
    )


def test_price_index_is_unaffected_by_location_mix_shift(run):
    next_quarter = date(2022, 4, 1)
    offers = [
        *[offer(10)] * 3,
        offer(100, "b"),
        offer(10, day=next_quarter),
        *[offer(100, "b", next_quarter)] * 3,
    ]
    rows = run("location_adjusted_price_index", **star(*offers))
    assert_same_rows(rows, [("N", DAY, 4, 100.0), ("N", next_quarter, 4, 100.0)])


def test_outlier_detection_skips_small_groups_and_prices_on_iqr_bound(run):
    houses = [offer(price) for price in (85, 100, 100, 105, 105, 105, 110, 110, 126)]
    villas = [offer(price, property_type="villa") for price in (5, 5, 5, 5, 5, 5, 999)]
    assert run("local_price_outliers", **star(*houses, *villas)) == [
        ("8", "N", "Avon", "house", 126, 100, 110, "high")
    ]


def test_second_clipping_iteration_removes_masked_outlier(run):
    rows = run(
        "iterative_price_clipping",
        **star(*[offer(2), offer(8)] * 10, offer(4000), offer(1e40)),
    )
    assert_same_rows(rows, [("N", "Avon", 22, 20, 2, 2.0, 8.0, 4.0)])


def test_lineage_assigns_one_outcome_per_bronze_price(run):
    older_version = listing("1", price="7", ingestion_timestamp=datetime(2026, 1, 1))
    bronze = [
        older_version,
        listing("1"),
        listing("1"),
        listing("2", price="POA"),
        listing("3", price="400000", floor="31"),
    ]
    assert_same_rows(
        [
            (row.listing_id, *row[3:])
            for row in run("price_lineage_trace", raw_listings=bronze)
        ],
        [
            ("1", 7.0, "superseded", None, None),
            ("1", 200_000.0, "superseded", None, None),
            ("1", 200_000.0, "carried", 200_000.0, "MID"),
            ("2", None, "imputed", 300_000.0, "PREMIUM"),
            ("3", 400_000.0, "rejected", None, None),
        ],
    )


def test_imputed_values_are_attributed_to_first_matching_rule(run):
    bronze = [
        listing("1"),
        listing("2", condition=""),
        listing("3", condition=None, city="Brook", floor="31"),
    ]
    rows = [
        row[1:]
        for row in run("imputation_report", raw_listings=bronze)
        if row.column_name == "condition"
    ]
    assert sorted(rows) == [("city_mode", 1, 1), ("given", 1, 1), ("global_mode", 1, 0)]


def test_preview_returns_ten_latest_rows_with_null_ids_last(run):
    latest_listing = listing("z", floor="31", ingestion_timestamp=datetime(2026, 2, 1))
    rows = sorted(
        run(
            "layer_preview",
            raw_listings=[listing(None), *map(listing, "abcdefghi"), latest_listing],
        )
    )
    assert [row.listing_id for row in rows] == [*"zabcdefghi", *"abcdefghi", None]


def test_catalog_distinguishes_nulls_from_blanks_and_breaks_ties_by_code_point(run):
    bronze = [
        listing(city=city) for city in (None, "", "  ", "Évry", "Évry", "Zug", "Zug")
    ]
    profiles = {row[:2]: row[2:] for row in run("column_catalog", raw_listings=bronze)}
    assert profiles["raw_listings", "city"] == (4, 7, 1, 4, 2, 4, "Zug", 2)


def test_load_audit_counts_short_long_and_multiline_records(run):
    content = '\ufeff\na,b\r\n1,2\r\n\r\n  \n3,4,\n"x\r\ny,z",5'
    files = [
        (1, "a.csv", datetime(2026, 1, 1), content),
        (2, "b.csv", datetime(2026, 1, 1), ""),
    ]
    rows = run("bronze_load_audit", listing_files=files)
    assert sorted(rows) == [(1, "a.csv", 2, 4, 1, 1, 1), (2, "b.csv", *[0] * 5)]


def test_header_drift_detects_renamed_and_reordered_columns(run):
    header = ",".join(
        [
            '" Listing_ID "',
            "country",
            "property_type",
            "city",
            "district",
            *TEXT_COLUMNS[5:],
            "city",
        ]
    )
    assert sorted(
        run(
            "csv_header_drift",
            listing_files=[(1, "a.csv", datetime(2026, 1, 1), header)],
        )
    ) == [
        (1, "COUNTRY", "moved", 3, 2),
        (1, "DISTRICT", "unexpected", None, 5),
        (1, "NEIGHBORHOOD", "missing", 5, None),
        (1, "PROPERTY_TYPE", "moved", 2, 3),
    ]
