"""Test how refresh runs fail, retry and resume, using synthetic listings and injected failures."""

from dataclasses import replace
from datetime import date
from unittest.mock import Mock

import pytest

from lintel.operators.checks import ChecksFailed, holds
from lintel.plans.warehouse.dictionary import build_data_dictionary
from lintel.plans.warehouse.gold import read_joined_star
from lintel.plans.warehouse.layout import MissingSettingsError, Warehouse
from lintel.plans.warehouse.refresh import RefreshRun
from lintel.plans.warehouse.rules import SilverRules
from tests.helpers import make_df, listing, collect_sorted


@pytest.fixture
def refresh(spark, tmp_path):
    bronze = make_df(spark, "raw_listings", [listing("1"), listing("1"), listing("2")])
    return RefreshRun(
        Warehouse(spark, str(tmp_path / "warehouse")),
        SilverRules(date(2026, 1, 20)),
        bronze=bronze,
    )


def test_settings_are_validated_before_any_write(refresh):
    with pytest.raises(MissingSettingsError, match="source, as_of"):
        replace(refresh, rules=None).run()
    assert not refresh.warehouse.folder("").exists()


def test_layer_is_retried_after_transient_failure(refresh):
    flaky_hook = Mock(side_effect=[OSError("storage is away"), None])
    assert replace(refresh, before_table=flaky_hook).run(["silver"]) == ["silver"]


def test_failed_retry_stops_downstream_layers(refresh):
    failing_hook = Mock(side_effect=OSError("storage is away"))
    with pytest.raises(OSError):
        replace(refresh, before_table=failing_hook).run(["silver", "gold"])
    assert [call.args for call in failing_hook.call_args_list] == [
        ("silver",),
        ("silver",),
    ]


def test_gold_is_rebuilt_after_another_run_replaces_silver(refresh):
    refresh.run(["silver", "gold"])
    replace(refresh, run_id="another").run(["silver"])
    assert refresh.run(["gold"]) == ["gold"]


def test_failed_checks_stop_run_only_when_configured(refresh):
    refresh.run(["silver", "gold", "checks"])
    with pytest.raises(ChecksFailed) as exc_info:
        replace(refresh, stop_on_failed_checks=True).run(["checks"])
    assert exc_info.value.names == ["bronze.listing_id unique"]


def get_published_state(warehouse):
    return warehouse.published_run(), collect_sorted(
        read_joined_star(warehouse), "listing_key", "city"
    )


def test_silver_quality_gate_stops_run_before_gold_is_built(refresh):
    with pytest.raises(ChecksFailed, match="silver.price cheap"):
        replace(
            refresh, gated=True, checks=[holds("cheap", "silver", "price", "price < 9")]
        ).run(["silver", "gold"])
    assert not refresh.warehouse.table("fact_listings").exists()


def test_catalog_describes_every_column_after_repeated_refreshes(spark, refresh):
    warehouse = refresh.warehouse
    warehouse.table("bronze").replace(refresh.bronze)
    for run_id in ("first", "second"):
        replace(refresh, run_id=run_id).run(["silver", "gold"])
        warehouse.register()
    entries = {
        (row.table_name, row.column_name): row
        for row in build_data_dictionary(warehouse).collect()
    }
    assert len(entries) == 17 + 24 + 11 + 9 + 13 + 10
    assert all(
        row.table_description and row.column_description for row in entries.values()
    )
    assert entries["bronze", "ingestion_timestamp"][2:6] == ("timestamp", None, None, 3)
    key_entry = entries["fact_listings", "location_key"]
    assert key_entry[2:6] == ("bigint", "not_null,relationships", "dim_location", 2)
    assert ("location_key", "bigint", key_entry.column_description) in collect_sorted(
        spark.sql("DESCRIBE gold.fact_listings")
    )
