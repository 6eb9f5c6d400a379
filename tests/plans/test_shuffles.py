"""Test how many times the warehouse builds shuffle each listing."""

import pytest

from lintel.plans.incremental.star import IncrementalStar
from lintel.plans.warehouse.gold import build_gold
from lintel.plans.warehouse.layout import Warehouse
from lintel.plans.warehouse.rules import DEFAULT_AS_OF, SilverRules
from lintel.plans.warehouse.silver import build_silver
from tests.helpers import make_df, listing, recorded_stages

NUM_LISTINGS = 20_000


@pytest.fixture
def bronze(spark, tmp_path):
    make_df(
        spark, "raw_listings", [listing(str(n)) for n in range(NUM_LISTINGS)]
    ).write.parquet(str(tmp_path / "bronze"))
    return spark.read.parquet(str(tmp_path / "bronze"))


def shuffle_records_per_listing(stages):
    return sum(stage.shuffleWriteRecords() for stage in stages) / NUM_LISTINGS


def test_silver_and_gold_share_deduplication_shuffle(spark, bronze, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with recorded_stages(spark) as stages:
        build_silver(warehouse, bronze, SilverRules(DEFAULT_AS_OF))
        build_gold(warehouse)
    assert warehouse.star_tables()["fact_listings"].count() == NUM_LISTINGS
    assert 1 <= shuffle_records_per_listing(stages) < 1.1


def test_incremental_star_initial_load_shuffles_ids_and_rows_once_each(
    spark, bronze, tmp_path
):
    star = IncrementalStar(spark, str(tmp_path / "star"), SilverRules(DEFAULT_AS_OF))
    with recorded_stages(spark) as stages:
        star.start(bronze)
    assert star.read().count() == NUM_LISTINGS
    assert 2 <= shuffle_records_per_listing(stages) < 2.1
