"""Test streaming jobs across restarts and different micro-batch boundaries, using synthetic messages."""

import uuid

import pytest
from lintel.sources.inputs import read_input
from lintel.streaming.changes import DeduplicatedChanges, LatestListings
from lintel.streaming.job import replay_feed
from lintel.streaming.signals import CityActivity, LateArrivals, PriceDropAlerts
from tests.helpers import assert_matches_sql, make_df, listing, collect_sorted, update


def write_updates(job, *updates):
    make_df(job.spark, "listing_updates", updates).coalesce(1).write.parquet(
        f"{job.source}/{uuid.uuid4().hex}"
    )


@pytest.mark.parametrize(
    "kind, statement",
    [
        (LatestListings, "stream_listing_upsert"),
        (DeduplicatedChanges, "stream_dedup_updates"),
    ],
)
def test_result_is_independent_of_arrival_order(spark, awkward_dir, kind, statement):
    job = kind.in_scratch(spark)
    job.files_per_batch = 1
    read_input(spark, awkward_dir, "listing_updates").repartition(4).write.parquet(
        f"{job.source}/shuffled"
    )
    job.catch_up()
    assert_matches_sql(job.read(), statement, awkward_dir)


@pytest.mark.parametrize(
    "kind, statement",
    [
        (CityActivity, "stream_city_activity"),
        (PriceDropAlerts, "stream_price_drop_alerts"),
        (LateArrivals, "stream_late_arrivals"),
    ],
)
def test_single_batch_replay_matches_sql(spark, awkward_dir, kind, statement):
    assert_matches_sql(
        replay_feed(kind.in_scratch(spark), awkward_dir, waves=1),
        statement,
        awkward_dir,
    )


def test_late_update_is_reported_without_triggering_alert(spark, caplog):
    job = PriceDropAlerts.in_scratch(spark)
    for update_id, delivery_day, capture_day, price in [
        (1, 5, 5, "100"),
        (2, 4, 6, "50"),
        (3, 6, 6, "90"),
    ]:
        write_updates(
            job, update(update_id, "1", delivery_day, capture_day, price=price)
        )
        job.catch_up()
    assert collect_sorted(job.read(), "update_id", "old_price") == [(3, 100)]
    assert (
        collect_sorted(job.stragglers.read(), "update_id") == [(2,)]
        and "1 updates of finished days" in caplog.text
    )


@pytest.mark.parametrize("files_per_batch", [1, 3, None])
def test_city_activity_drops_no_updates_when_files_span_multiple_months(
    spark, data_dir, files_per_batch
):
    job = CityActivity.in_scratch(spark)
    job.files_per_batch = files_per_batch
    read_input(spark, data_dir, "listing_updates").repartition(4).write.parquet(
        f"{job.source}/mixed"
    )
    job.catch_up()
    assert_matches_sql(job.read(), "stream_city_activity", data_dir)
