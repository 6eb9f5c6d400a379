"""Test publish policies and data quality alerts on synthetic data."""

from datetime import date

import pytest

from lintel.operators.checks import ChecksFailed, not_null, unique
from lintel.plans.quality.monitors import compute_missing_rates, record_alerts
from lintel.plans.quality.publish import CheckedRows
from lintel.sources.tables import Table
from tests.helpers import make_df, collect_sorted, update

CHECKS = [unique("facts", "id"), not_null("facts", "price")]


@pytest.fixture(scope="module")
def facts(spark):
    return make_df(spark, "id int, price int", [(1, 10), (2, 20), (2, None)])


@pytest.fixture(scope="module")
def checked(facts):
    return CheckedRows.of({"facts": facts}, CHECKS)


@pytest.fixture
def target(spark, tmp_path):
    return Table(spark, tmp_path / "target")


def test_report_policy_publishes_all_rows(checked, facts, target):
    checked.publish(target, "report")
    assert collect_sorted(target.read()) == collect_sorted(facts)


def test_stop_policy_publishes_only_when_all_checks_pass(checked, facts, target):
    CheckedRows.of({"facts": facts.filter("id = 1")}, CHECKS).publish(target, "stop")
    with pytest.raises(ChecksFailed, match="id_unique, price_not_null"):
        checked.publish(target, "stop")
    assert collect_sorted(target.read()) == [(1, 10)]


def test_quarantine_policy_quarantines_all_rows_with_duplicate_key(
    spark, checked, target, tmp_path
):
    quarantine = Table(spark, tmp_path / "quarantine")
    checked.publish(target, "quarantine", quarantine)
    assert collect_sorted(target.read()) == [(1, 10)]
    assert collect_sorted(quarantine.read()) == [
        (2, None, ["id_unique", "price_not_null"]),
        (2, 20, ["id_unique"]),
    ]


@pytest.mark.parametrize("policy", ["quarantine", "ignore"])
def test_misconfigured_or_unknown_policy_raises_without_publishing(
    checked, target, policy
):
    with pytest.raises(ValueError):
        checked.publish(target, policy)
    assert not target.exists()


def test_alert_is_recorded_once_when_missing_rate_rises_over_ten_points(spark, target):
    blank_counts_by_day = {1: 7, 2: 8, 10: 0, 17: 2}
    updates = [
        update(day * 10 + n, "1", day, day, price=" " if n < blank_count else "5")
        for day, blank_count in blank_counts_by_day.items()
        for n in range(10)
    ]
    rates_df = compute_missing_rates(
        make_df(spark, "listing_updates", updates + updates[10:13])
    )
    for _ in range(2):
        record_alerts(rates_df, target)
    assert collect_sorted(target.read()) == [
        (date(2026, 4, 17), "price", 10, 2, 0.2, 0.0, True)
    ]
