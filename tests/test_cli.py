"""Test the CLI commands end to end on a synthetic CSV delivery."""

import re

import pytest

from lintel.catalog import queries
from lintel.cli import main
from tests.helpers import collect_sorted

DELIVERY_CSV = """\
Listing_ID,property_type,country,city,surface_m2,num_rooms,num_bathrooms,price,listing_date
1,apt,norland,avon,50,2,1,"EUR 150,000",2026-01-05
1,apt,norland,avon,50,2,1,"EUR 150,000",2026-01-05
2,house,,AVON,120,5,2,$450000,06.01.2026
3,house,norland,avon,5,5,2,1000,2026-01-07
"""
EXTRA_CHECKS_TOML = """
[[unique]]
table = "silver"
column = "listing_id"

[[holds]]
name = "affordable"
table = "fact_listings"
column = "price"
condition = "price < 400000"
"""


@pytest.fixture
def run(spark):
    return lambda *args: main(list(map(str, args)))


@pytest.fixture
def source(tmp_path):
    (tmp_path / "source").mkdir()
    (tmp_path / "source" / "delivery.csv").write_text(DELIVERY_CSV)
    return tmp_path / "source"


def test_builds_validates_and_queries_warehouse(spark, run, source, tmp_path):
    warehouse_args = ["--target", tmp_path / "warehouse", "--gold-namespace", "star"]
    refresh_args = [
        "--as-of",
        "2026-01-10",
        "--strip-currency-signs",
        "--all-date-formats",
        "--keep-outliers",
    ]
    assert run("refresh", *warehouse_args, "--source", source, *refresh_args) == 0
    assert run("publish", *warehouse_args) == 0
    assert run("reconcile", *warehouse_args, "--output", tmp_path / "balances") == 0
    assert (
        collect_sorted(spark.read.parquet(str(tmp_path / "balances")), "is_balanced")
        == [(True,)] * 8
    )

    checks_path = tmp_path / "checks.toml"
    checks_path.write_text(EXTRA_CHECKS_TOML)
    assert (
        run(
            "refresh",
            *warehouse_args,
            "--layers",
            "checks",
            "--checks",
            checks_path,
            "--stop-on-failed-checks",
        )
        == 1
    )

    statement = "SELECT country, price, days_on_market FROM star.published_facts NATURAL JOIN star.dim_location"
    assert run("sql", statement, *warehouse_args, "--output", tmp_path / "result") == 0
    assert collect_sorted(spark.read.parquet(str(tmp_path / "result"))) == [
        ("Norland", 150_000, 5),
        ("Norland", 450_000, 4),
    ]
    failed_checks = collect_sorted(
        spark.table("star.check_results").filter("NOT passed"),
        "table_name",
        "check_name",
        "failures",
    )
    assert failed_checks == [
        ("bronze", "unique", 1),
        ("fact_listings", "affordable", 1),
    ]


def test_missing_settings_are_reported_together(run, capsys):
    assert run("refresh") == 2
    assert "Missing settings: target, source" in capsys.readouterr().err


def test_missing_source_is_reported_without_writing_output(run, tmp_path, capsys):
    assert (
        run(
            "refresh",
            "--source",
            tmp_path / "typo",
            "--target",
            tmp_path / "warehouse",
            "--retry-delay",
            0,
        )
        == 2
    )
    assert "typo" in capsys.readouterr().err
    assert not (tmp_path / "warehouse").exists()


def test_only_new_deliveries_are_loaded(run, source, tmp_path, capsys):
    for _ in range(2):
        run("load-new", "--source", source, "--target", tmp_path / "bronze")
    assert capsys.readouterr().out.splitlines() == [
        "Loaded 1 new deliveries",
        "Loaded 0 new deliveries",
    ]


def test_stream_processes_available_data_and_stops(spark, run, source, tmp_path):
    run(
        "stream",
        "csv",
        "--source",
        source,
        "--target",
        tmp_path / "job",
        "--output",
        tmp_path / "result",
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 4


def test_queries_are_listed_described_and_run(run, awkward_dir, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        queries()
    )
    run("describe", "listings_by_country")
    assert "largest first" in capsys.readouterr().out
    run("query", "listings_by_country", "--data", awkward_dir)
    assert "Norland" in capsys.readouterr().out
