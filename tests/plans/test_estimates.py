"""Check that each approximation is within its documented error bound of the exact result."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from lintel.plans.reports.estimates import (
    PERCENTILES,
    approx_distinct_listings,
    approx_frequent_values,
    approx_imputation_medians,
    approx_price_quantiles,
    estimate_distinct_ids_by_period,
    build_monthly_id_sketches,
    stratified_review_sample,
    stratified_sample,
)
from lintel.sql import load_equivalent_sql
from tests.helpers import run_sql, collect_sorted


@pytest.fixture(params=["large_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate, values, probability, relative_error):
    values = sorted(values)
    assert values[0] <= estimate <= values[-1]
    assert (
        bisect_left(values, estimate)
        <= (probability + relative_error) * len(values) + 1
    )
    assert (
        bisect_right(values, estimate)
        >= (probability - relative_error) * len(values) - 1
    )


def test_approx_medians_within_error_bound(spark, folder):
    columns, listings = run_sql(load_equivalent_sql("typed_listings"), folder)
    values_by_column = {
        name: [value for value in values if value is not None]
        for (name, _), *values in zip(columns, *listings)
    }
    estimates = approx_imputation_medians(spark, folder).collect()
    assert len(estimates) == 6
    for name, count, estimate in estimates:
        assert count == len(values_by_column[name])
        assert_near_rank(estimate, values_by_column[name], 0.5, 0.0005)


def test_approx_price_quantiles_within_error_bound(spark, folder):
    query = "SELECT country, city, price FROM mart_facts JOIN mart_locations USING (location_key)"
    prices_by_group = defaultdict(list)
    for country, city, price in run_sql(
        f"{query} WHERE price > 0 AND isfinite(price)", folder
    )[1]:
        for group in [
            ("total", None, None),
            ("country", country, None),
            ("city", country, city),
        ]:
            prices_by_group[group].append(price)

    estimates = {
        row[:4]: row for row in approx_price_quantiles(spark, folder).collect()
    }
    assert len(estimates) == len(prices_by_group) * len(PERCENTILES)
    for group, prices in prices_by_group.items():
        rows = [estimates[*group, pct] for pct in PERCENTILES]
        assert rows == sorted(rows, key=lambda row: row.approx_price)
        for row in rows:
            assert row.value_count == len(prices)
            assert_near_rank(row.approx_price, prices, row.pct / 100, 0.008)


def test_approx_distinct_listings_within_error_bound(spark, folder):
    query = """
        SELECT listing_id, strftime(ingestion_timestamp, '%Y-%m')
        FROM (FROM raw_listings UNION ALL BY NAME FROM listing_updates) WHERE trim(listing_id, ' ') <> ''
    """
    ids_by_period = defaultdict(list)
    for listing_id, month in run_sql(query, folder)[1]:
        for period in (month, month[:4], "all"):
            ids_by_period[period].append(listing_id)

    estimates = collect_sorted(approx_distinct_listings(spark, folder))
    assert [row[:2] for row in estimates] == sorted(
        (period, len(ids)) for period, ids in ids_by_period.items()
    )
    for period, _, estimate in estimates:
        assert estimate == pytest.approx(len(set(ids_by_period[period])), rel=0.03)


def test_duplicate_rows_do_not_change_distinct_estimate(spark):
    timestamp_expr = (
        "make_timestamp_ntz(2025, 1 + id % 2, 1, 0, 0, 0) AS ingestion_timestamp"
    )
    df = spark.range(150_000).selectExpr(
        "CAST(id AS string) AS listing_id", timestamp_expr
    )
    baseline, with_duplicates = (
        collect_sorted(
            estimate_distinct_ids_by_period(build_monthly_id_sketches(input_df)),
            "period",
            "approx_listings",
        )
        for input_df in (df, df.union(df.sample(0.5, seed=1)).repartition(3))
    )
    assert baseline == with_duplicates


def test_approx_frequent_values_within_error_bound(spark, folder):
    columns = ["listing_id", "city", "neighborhood", "price"]
    rows = run_sql(f"SELECT {', '.join(columns)} FROM raw_listings", folder)[1]
    exact_counts = Counter(
        (name, value)
        for row in rows
        for name, value in zip(columns, row)
        if value is not None
    )

    estimates = {
        (name, value): count
        for name, value, count in approx_frequent_values(spark, folder).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(rows)
    } <= set(estimates)
    for key, count in estimates.items():
        assert exact_counts[key] >= 0.004 * len(rows)
        assert abs(count - exact_counts[key]) <= 0.001 * len(rows)


def test_review_sample_draws_uniformly_from_each_city(spark, folder):
    latest_query = load_equivalent_sql("dedup_latest_listing")
    query = f"SELECT nullif(lower(trim(city, ' ')), ''), list(listing_id ORDER BY listing_id) FROM ({latest_query})"
    strata = dict(
        run_sql(f"{query} WHERE listing_id IS NOT NULL GROUP BY 1", folder)[1]
    )

    sample = stratified_review_sample(spark, folder).collect()
    expected = [
        (city, n + 1, len(ids))
        for city, ids in strata.items()
        for n in range(min(20, len(ids)))
    ]
    assert Counter(row[:3] for row in sample) == Counter(expected)
    assert len({row.listing_id for row in sample}) == len(sample)
    relative_ranks = [
        (strata[row.city].index(row.listing_id) + 0.5) / row.stratum_size
        for row in sample
    ]
    assert sum(relative_ranks) / len(relative_ranks) == pytest.approx(
        0.5, abs=1 / len(relative_ranks) ** 0.5
    )


def test_stratified_sample_depends_on_seed_not_row_order(spark):
    df = spark.range(500).selectExpr("id % 2 AS stratum", "id")
    sample = collect_sorted(stratified_sample(df, "stratum", "id", 5, seed=1))
    assert sample == collect_sorted(
        stratified_sample(df.repartition(3), "stratum", "id", 5, seed=1)
    )
    assert sample != collect_sorted(stratified_sample(df, "stratum", "id", 5, seed=2))
