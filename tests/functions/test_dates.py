from datetime import date

from pyspark.sql.functions import struct

from lintel.functions.dates import (
    ANY_TIME,
    date_key,
    day_of_week,
    is_weekend,
    parse_any_date,
)
from lintel.plans.warehouse.rules import ALL_DATE_FORMATS, DATE_FORMATS
from tests.helpers import evaluate

MARCH_5 = date(2025, 3, 5)


def test_default_formats_ignore_valid_time_and_offset(spark):
    inputs = [
        " 2025-03-05 ",
        "03/05/2025",
        "05-mAr-2025",
        "2025-03-05 23:59:59",
        "2025-03-05T23:40:00.5-05:00",
    ]
    assert evaluate(
        spark, lambda text: parse_any_date(text, DATE_FORMATS), inputs
    ) == dict.fromkeys(inputs, MARCH_5)


def test_incomplete_and_invalid_dates_parse_to_null(spark):
    inputs = [
        "2025",
        "2025-3-5",
        "2025-02-29",
        "0000-01-01",
        "25/03/2025",
        "05-Foo-2025",
        "2025-03-05 24:00:00",
        None,
    ]
    assert evaluate(
        spark, lambda text: parse_any_date(text, DATE_FORMATS), inputs
    ) == dict.fromkeys(inputs)


def test_uses_first_format_that_yields_valid_date(spark):
    cases = {
        "03/05/2025": MARCH_5,
        "25/03/2025": date(2025, 3, 25),
        "05.03.2025": MARCH_5,
        "2025/03/05": MARCH_5,
        "2025-03-05 around noon": MARCH_5,
        "05.03.2025 around noon": None,
        "05x03x2025": None,
    }
    assert (
        evaluate(
            spark, lambda text: parse_any_date(text, ALL_DATE_FORMATS, ANY_TIME), cases
        )
        == cases
    )


def test_date_parts_use_sunday_as_day_zero(spark):
    cases = {
        date(2024, 2, 3): (20240203, 6, True),
        date(2024, 2, 4): (20240204, 0, True),
        date(2024, 12, 30): (20241230, 1, False),
    }
    actual = evaluate(
        spark,
        lambda day: struct(date_key(day), day_of_week(day), is_weekend(day)),
        cases,
        "date",
    )
    assert actual == cases
