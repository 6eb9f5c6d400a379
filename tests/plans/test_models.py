"""Evaluate the models on held-out data against the simple baselines they are meant to replace."""

import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from lintel.plans.models.anomalies import listing_anomaly_scores, rank_anomalies
from lintel.plans.models.energy import (
    RATINGS,
    energy_rating_model,
    predict_energy_ratings,
)
from lintel.plans.models.segments import PROFILE_FEATURES, neighborhood_segments
from lintel.plans.models.valuation import (
    PriceModel,
    price_valuation_model,
    select_valuation_listings,
)
from lintel.plans.warehouse.rules import DEFAULT_AS_OF, SilverRules
from lintel.sources.inputs import read_input
from lintel.sources.star import Star
from lintel.sources.tables import Table
from lintel.sql import load_equivalent_sql
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.helpers import assert_same_rows, make_df, listing, run_sql, collect_sorted

CUTOFF = date(2023, 7, 1)
PRICED_LISTINGS_SQL = """
    SELECT listing_key, price, mart_facts.surface_m2 AS surface, listing_date
    FROM mart_facts
    JOIN mart_locations USING (location_key) JOIN mart_properties USING (property_key) JOIN mart_dates USING (time_key)
    QUALIFY count(listing_key) OVER (PARTITION BY listing_key) = 1
        AND price > 0 AND isfinite(price) AND surface > 0 AND listing_date IS NOT NULL
"""
MONTHLY_VOLUMES_SQL = """
    SELECT country, date_trunc('month', listing_date)::date, count(*)
    FROM mart_facts JOIN mart_locations USING (location_key) JOIN mart_dates USING (time_key)
    WHERE country IS NOT NULL AND listing_date IS NOT NULL GROUP BY ALL
"""


def test_valuation_beats_median_unit_price_baseline(spark, data_dir):
    listings = run_sql(PRICED_LISTINGS_SQL, data_dir)[1]
    median_unit_price = np.median(
        [price / surface for _, price, surface, day in listings if day < CUTOFF]
    )
    baseline = [
        (key, price, surface * median_unit_price)
        for key, price, surface, day in listings
        if day >= CUTOFF
    ]
    predictions = collect_sorted(price_valuation_model(spark, data_dir))

    def median_abs_log_error(rows):
        return np.median(
            [abs(math.log(predicted / price)) for _, price, predicted in rows]
        )

    assert_same_rows([row[:2] for row in predictions], [row[:2] for row in baseline])
    assert median_abs_log_error(predictions) < 0.6 * median_abs_log_error(baseline)


def test_valuation_ignores_holdout_prices_and_saved_model_handles_unseen_categories(
    spark, awkward_dir, tmp_path
):
    model_table = Table(spark, tmp_path / "model")
    predicted = dict(
        collect_sorted(
            price_valuation_model(spark, awkward_dir, model=model_table),
            "listing_key",
            "predicted_price",
        )
    )
    assert set(predicted) == {
        key
        for key, *_, day in run_sql(PRICED_LISTINGS_SQL, awkward_dir)[1]
        if day >= CUTOFF
    }

    tables = generate_edge_case_tables()
    tables["mart_facts"] = [
        (
            {**fact, "price": fact["price"] * 7}
            if fact["listing_key"] in predicted and fact["price"]
            else fact
        )
        for fact in reversed(tables["mart_facts"])
    ]
    rerun_df = price_valuation_model(spark, write_tables(tmp_path, tables))
    assert dict(
        collect_sorted(rerun_df, "listing_key", "predicted_price")
    ) == pytest.approx(predicted, rel=1e-7)

    schema = select_valuation_listings(Star.read(spark, awkward_dir)).schema.toDDL()
    unseen_df = make_df(
        spark,
        schema,
        [{"surface_m2": 65, "country": "Nowhere", "condition": "haunted"}],
    )
    assert (
        50_000
        < PriceModel.load(model_table).predict(unseen_df).first().predicted_price
        < 500_000
    )


def test_saved_model_preserves_effects_of_high_cardinality_feature(
    spark, empty_dir, tmp_path
):
    rows = [
        {
            "price": 1e5 * math.exp(n % 7 / 10),
            "surface_m2": 50,
            "condition": f"state {n}",
        }
        for n in range(60)
    ] * 50
    listings = make_df(
        spark,
        select_valuation_listings(Star.read(spark, empty_dir)).schema.toDDL(),
        rows,
    )
    PriceModel.fit(listings).save(model_table := Table(spark, tmp_path))
    actual, predicted = zip(
        *collect_sorted(
            PriceModel.load(model_table).predict(listings), "price", "predicted_price"
        )
    )
    assert len(actual) == 3000 and predicted == pytest.approx(actual, rel=0.02)


def test_energy_model_beats_majority_class_baseline(spark, data_dir):
    holdout_rows = (
        energy_rating_model(spark, data_dir).filter("row_role = 'holdout'").collect()
    )
    ((_, baseline_correct),) = Counter(
        row.energy_rating for row in holdout_rows
    ).most_common(1)
    model_correct = sum(
        row.energy_rating == row.predicted_rating for row in holdout_rows
    )
    assert model_correct - baseline_correct > 0.25 * len(holdout_rows)


def test_holdout_ratings_do_not_leak_into_training(spark, awkward_dir):
    properties = read_input(spark, awkward_dir, "mart_properties")
    masked_rating = when(~col("property_key").rlike("[05]$"), col("energy_rating"))
    result_df = predict_energy_ratings(properties)
    masked_result_df = predict_energy_ratings(
        properties.withColumn("energy_rating", masked_rating)
    )
    assert collect_sorted(
        result_df, "property_key", "predicted_rating"
    ) == collect_sorted(masked_result_df, "property_key", "predicted_rating")

    expected_sql = """
        SELECT property_key, if(energy_rating IS NULL, 'missing', 'holdout'), energy_rating FROM mart_properties
        QUALIFY count(property_key) OVER (PARTITION BY property_key) = 1
            AND (energy_rating IS NULL OR property_key[-1] IN ('0', '5'))
    """
    assert_same_rows(
        collect_sorted(result_df.drop("predicted_rating")),
        run_sql(expected_sql, awkward_dir)[1],
    )
    assert {row.predicted_rating for row in result_df.collect()} <= set(RATINGS)


@pytest.mark.parametrize("ratings", ["E", "AAG"])
def test_only_ratings_seen_in_training_are_predicted(spark, ratings):
    rows = [
        {"property_key": str(n), "energy_rating": rating}
        for n, rating in enumerate([*ratings, "pending"], 1)
    ]
    (row,) = predict_energy_ratings(make_df(spark, "mart_properties", rows)).collect()
    assert row.row_role == "missing" and row.predicted_rating in set(ratings)


def test_segments_are_compact_converged_and_ordered_by_price(spark, data_dir):
    rows = np.array(
        collect_sorted(
            neighborhood_segments(spark, data_dir), *PROFILE_FEATURES, "segment"
        )
    )
    points = rows[:, :3] / rows[:, :3].std(axis=0)
    segments = rows[:, 3].astype(int)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[range(len(points)), segments].sum()
        < 0.52 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert (squared_distances.argmin(axis=1) == segments).mean() > 0.98
    assert (np.diff(centroids[:, 0]) > 0).all()


def test_locations_with_at_least_three_listings_are_profiled_and_segmented(
    spark, awkward_dir
):
    expected_sql = """
        SELECT location_key, avg(ln(price / facts.surface_m2)), avg(facts.surface_m2), avg(year_built)
        FROM mart_facts AS facts JOIN mart_properties USING (property_key)
        WHERE location_key + year_built IS NOT NULL AND price > 0 AND isfinite(price) AND facts.surface_m2 > 0
        GROUP BY ALL HAVING count(*) >= 3
    """
    rows = neighborhood_segments(spark, awkward_dir).collect()
    assert_same_rows([row[:4] for row in rows], run_sql(expected_sql, awkward_dir)[1])
    assert {row.segment for row in rows} <= {0, 1, 2, 3}


def test_listings_with_inconsistent_attributes_are_ranked_first(spark):
    # All listings are synthetic; the three anomalies deliberately pass every range check.
    rng = random.Random(9)

    def make_listing(
        listing_id, property_type, surface, rooms, unit_price, bathrooms=1
    ):
        numeric_fields = {
            "surface_m2": surface,
            "num_rooms": rooms,
            "num_bathrooms": bathrooms,
            "price": surface * unit_price,
        }
        return listing(
            listing_id,
            property_type=property_type,
            **{name: str(value) for name, value in numeric_fields.items()},
        )

    inliers = [
        make_listing(f"s{n}", "studio", rng.randint(22, 40), 1, rng.randint(2500, 3500))
        for n in range(100)
    ]
    inliers += [
        make_listing(
            f"h{n}", "house", rng.randint(100, 200), 5, rng.randint(2500, 3500)
        )
        for n in range(100)
    ]
    anomalies = [
        make_listing("rent", "house", 150, 5, 10),
        make_listing("cubicles", "studio", 25, 10, 3000, bathrooms=5),
        make_listing("spa", "house", 40, 1, 3000, bathrooms=5),
    ]
    ranked_df = rank_anomalies(
        make_df(spark, "raw_listings", inliers + anomalies), SilverRules(DEFAULT_AS_OF)
    )
    assert collect_sorted(
        ranked_df.filter("is_suspicious"), "anomaly_rank", "listing_id", "main_signal"
    ) == [
        (1, "rent", "price_for_city"),
        (2, "spa", "bathrooms_per_room"),
        (3, "cubicles", "area_per_room"),
    ]


def test_anomaly_scores_ignore_imputed_values_and_scope_cities_by_country(spark):
    # Synthetic data: silver imputes one studio's missing surface area with that of a large house.
    houses = [listing(f"h{n}", surface_m2="400", price="800000") for n in range(30)]
    studio_fields = {"property_type": "studio", "num_rooms": "1", "price": "50000"}
    studios = [
        listing(f"s{n}", surface_m2="25" if n else "", **studio_fields)
        for n in range(10)
    ]
    foreign_listings = [
        listing(f"a{n}", country="Sudland", surface_m2="400", price="40000")
        for n in range(9)
    ]
    ranked_df = rank_anomalies(
        make_df(spark, "raw_listings", houses + studios + foreign_listings),
        SilverRules(DEFAULT_AS_OF),
    )
    assert collect_sorted(
        ranked_df.filter("listing_id = 's0'"), "surface_m2", "filled_columns"
    ) == [(400, "surface_m2")]
    assert ranked_df.filter("anomaly_score > 0.1").isEmpty()


def test_every_silver_listing_is_ranked_once_with_finite_score(spark, awkward_dir):
    ranked_df = listing_anomaly_scores(spark, awkward_dir)
    ranks, ids, scores = zip(
        *collect_sorted(ranked_df, "anomaly_rank", "listing_id", "anomaly_score")
    )
    assert Counter(ids) == Counter(
        row[0]
        for row in run_sql(load_equivalent_sql("silver_listings"), awkward_dir)[1]
    )
    assert list(ranks) == list(range(1, len(ids) + 1))
    assert list(scores) == sorted(filter(math.isfinite, scores), reverse=True)
