import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from lintel.operators.quantiles import _rank_candidates, quantiles, with_quantiles
from lintel.operators.skew import HOT_GROUP_SETTING
from lintel.session import session_settings
from tests.helpers import assert_same_rows, make_df

PROBABILITIES = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "highest": 1.0}
SCHEMA = "key string, value double, weight bigint"


@pytest.fixture(params=["sorted", "binned", "binned again and again"])
def is_small(request, spark):
    with session_settings(
        spark, {HOT_GROUP_SETTING: "2"} if "again" in request.param else {}
    ):
        yield request.param == "sorted"


def make_weighted_rows():
    rng = random.Random(3)
    groups = {
        "spread": [rng.lognormvariate(12, 1) for _ in range(300)],
        "around zero": [
            rng.choice([0.0, -0.0, rng.gauss(0, 1e-3)]) for _ in range(101)
        ],
        "nearly equal": [
            1e15 + rng.randrange(4) * 10**8 + rng.randrange(1000) for _ in range(200)
        ],
        "extreme": [-1e308, 5e-324, 1e-300, 1e300, 1.7e308],
        "constant": [7.0] * 30,
        "single": [3.0],
        None: [1.0, 2.0, None, 4.0],
        "without values": [None, None, None],
    }
    return [
        (key, value, rng.randint(1, 3))
        for key, values in groups.items()
        for value in values
    ]


def numpy_quantiles(rows):
    groups = {}
    for key, value, weight in rows:
        if value is not None:
            groups.setdefault(key, []).extend([value] * weight)
    return {
        key: (len(values), *np.quantile(values, list(PROBABILITIES.values())).tolist())
        for key, values in groups.items()
    }


def test_quantiles_are_exact(spark, is_small):
    rows = make_weighted_rows()
    result_df = quantiles(
        make_df(spark, SCHEMA, rows),
        ["key"],
        col("value"),
        PROBABILITIES,
        "weight",
        is_small=is_small,
    )
    expected = numpy_quantiles(rows)
    assert_same_rows(
        result_df.collect(), [(key, *stats) for key, stats in expected.items()]
    )
    assert ("nearly equal", *expected["nearly equal"]) in result_df.collect()


def test_adds_group_quantiles_to_each_row(spark, is_small):
    rows = [row for row in make_weighted_rows() if row[0] != "nearly equal"]
    result_df = with_quantiles(
        make_df(spark, SCHEMA, rows),
        ["key"],
        col("value"),
        PROBABILITIES,
        "weight",
        is_small=is_small,
    )
    expected = numpy_quantiles(rows)
    assert_same_rows(
        result_df.collect(),
        [(*row, *expected[row[0]]) for row in rows if row[1] is not None],
    )


def test_sorts_only_small_subset_of_hot_group(spark):
    skewed_df = spark.range(400_000).selectExpr(
        "'hot' AS key", "1e5 + id AS _value", "1L AS _weight"
    )
    with session_settings(spark, {HOT_GROUP_SETTING: "1000"}):
        assert _rank_candidates(skewed_df, ["key"], [0.5]).count() < 1000
