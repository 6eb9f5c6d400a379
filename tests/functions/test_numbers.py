from fractions import Fraction

import pytest
from pyspark.sql.functions import col, struct

from lintel.functions.exact_sums import to_units, unit_exponent
from lintel.functions.numbers import (
    array_median,
    parse_double,
    parse_integer,
    round_cents,
)
from lintel.session import session_settings
from tests.helpers import evaluate, make_df

UNPARSEABLE_VALUES = [
    "",
    " ",
    ".",
    "-",
    "two",
    "NaN",
    "Infinity",
    "85d",
    "1f",
    "0x10",
    "85,5",
    "1e",
    "7\n",
    "\t7",
    "٧",
    None,
]


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, spark):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parse_double_accepts_only_finite_decimal_numbers(spark, either_ansi_mode):
    cases = {
        " 85.5 ": 85.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1.2e2": 120.0,
        "-1E-1": -0.1,
        "1e999": None,
    }
    cases |= dict.fromkeys(UNPARSEABLE_VALUES)
    assert evaluate(spark, parse_double, cases) == cases


def test_parse_integer_rounds_half_away_from_zero(spark, either_ansi_mode):
    cases = {
        "3": 3,
        "007": 7,
        "3.7": 4,
        "2.5": 3,
        "-2.5": -3,
        "0.49999999999999999999": 0,
        "+3": 3,
        "1e1": 10,
    }
    cases |= dict.fromkeys(UNPARSEABLE_VALUES)
    assert evaluate(spark, parse_integer, cases) == cases


def test_parse_integer_supports_int64_range_and_returns_null_on_overflow(spark):
    cases = {
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "1e30": None,
        "1e-999999999": 0,
    }
    assert evaluate(spark, parse_integer, cases) == cases


def test_round_cents_rounds_half_up_despite_floating_point_error(spark):
    cases = {
        1.005: 1.01,
        100001 / 40: 2500.03,
        2.6749999999999994: 2.68,
        2.6749: 2.67,
        -0.125: -0.13,
        1e305: 1e305,
    }
    assert evaluate(spark, round_cents, cases, "double") == cases


def test_array_median_handles_odd_even_and_empty_arrays(spark):
    arrays_df = make_df(
        spark, "numbers array<double>", [([3.0, 1.0, 2.0],), ([4.0, 1.0],), ([],)]
    )
    assert [
        row[0] for row in arrays_df.select(array_median(col("numbers"))).collect()
    ] == [2.0, 2.5, None]


def test_to_units_converts_doubles_losslessly(spark):
    values = [
        0.1,
        255.99999999999997,
        256.0,
        199_999.99,
        -7.25,
        1e-300,
        5e-324,
        1.7e308,
    ]
    converted = evaluate(
        spark,
        lambda x: struct(unit_exponent(x), to_units(x, unit_exponent(x))),
        values,
        "double",
    )
    for value, (exponent, units) in converted.items():
        assert int(units) * Fraction(2) ** exponent == Fraction(value)
