from pyspark.sql.functions import struct

from lintel.functions.money import (
    PRICE_NOISE_WITH_SIGNS,
    parse_money,
    parse_price,
    price_segment,
)
from tests.helpers import evaluate


def test_parse_price_strips_uppercase_letters_spaces_and_commas(spark):
    cases = {
        "241000": 241000.0,
        "123456789012345678": 123456789012345678.0,
        "USD 1,234.50": 1234.5,
        "1E5": 15.0,
        "1e5": 100000.0,
        "250K": 250.0,
        "-5": -5.0,
        **dict.fromkeys(["$100", "100 usd", "POA", "", "9" * 400, None]),
    }
    assert evaluate(spark, parse_price, cases) == cases


def test_parse_price_optionally_strips_currency_symbols(spark):
    cases = {"$100": 100.0, "£ 9,000": 9000.0, "5 €": 5.0, "¥5": None}
    assert (
        evaluate(spark, lambda text: parse_price(text, PRICE_NOISE_WITH_SIGNS), cases)
        == cases
    )


def test_parse_money_allows_at_most_one_currency_prefix_or_suffix(spark):
    cases = {
        "100": (100.0, None, "ok"),
        " 1,000.50 ": (1000.5, None, "ok"),
        "$100": (100.0, "USD", "ok"),
        "100 €": (100.0, "EUR", "ok"),
        "£-3": (-3.0, "GBP", "ok"),
        "0 chf": (0.0, "CHF", "ok"),
        **dict.fromkeys(
            ["€5 EUR", "1E5", "250K", "POA", "5.", "+5", "-$5", "9" * 400],
            (None, None, "invalid"),
        ),
        **dict.fromkeys([" , ", "", None], (None, None, "missing")),
    }
    assert evaluate(spark, lambda text: struct(*parse_money(text)), cases) == cases


def test_price_segment_lower_bounds_are_inclusive(spark):
    cases = {
        -1.0: "BUDGET",
        99999.99: "BUDGET",
        1e5: "MID",
        3e5: "PREMIUM",
        6e5: "LUXURY",
        None: "LUXURY",
    }
    assert evaluate(spark, price_segment, cases, "double") == cases
