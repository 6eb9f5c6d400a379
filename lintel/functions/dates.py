"""Date parsing and calendar attributes, independent of the session time zone and locale."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    dayofmonth,
    dayofweek,
    find_in_set,
    lit,
    lower,
    trim,
    weekday,
    when,
    year,
)

ISO_DATE = "yyyy-MM-dd"

# Time suffix patterns for ISO dates: strict (a valid time with optional fraction and offset) and lenient (any text).
VALID_TIME = r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d++)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?"
ANY_TIME = r"[ T](?s:.*+)"

_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MMM": "[A-Za-z]{3}",
    "MM": r"\d\d",
    "dd": r"\d\d",
}
_FIELD = re.compile("|".join(_FIELD_PATTERNS))


def parse_date(
    text: Column, date_format: str, time_pattern: str = VALID_TIME
) -> Column:
    """Parse a zero-padded date in ``date_format``, returning null if it is invalid.

    Formats consist of ``yyyy``, ``MM``, ``MMM`` (English month abbreviation), ``dd`` and separators. An ISO date may
    have a suffix matching ``time_pattern``, which is ignored.
    """
    text = trim(text)
    pattern = _FIELD.sub(
        lambda match: _FIELD_PATTERNS[match[0]], re.escape(date_format)
    )
    if date_format == ISO_DATE:
        return when(
            text.rlike(rf"\A{pattern}(?:{time_pattern})?\z"),
            text.substr(1, len(ISO_DATE)).try_cast("date"),
        )
    fields = {
        match[0]: text.substr(match.start() + 1, len(match[0]))
        for match in _FIELD.finditer(date_format)
    }
    month = (
        fields["MM"]
        if "MM" in fields
        else find_in_set(lower(fields["MMM"]), lit(_MONTHS)).cast("string")
    )
    return when(
        text.rlike(rf"\A{pattern}\z"),
        concat_ws("-", fields["yyyy"], month, fields["dd"]).try_cast("date"),
    )


def parse_any_date(
    text: Column, date_formats: Sequence[str], time_pattern: str = VALID_TIME
) -> Column:
    """Parse a date using the first of ``date_formats`` that succeeds."""
    return coalesce(
        *(parse_date(text, date_format, time_pattern) for date_format in date_formats)
    )


def date_key(date_col: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer key."""
    return year(date_col) * 10000 + F.month(date_col) * 100 + dayofmonth(date_col)


def day_of_week(date_col: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date_col) - 1


def is_weekend(date_col: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return weekday(date_col) >= 5


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since the start of year 0, so consecutive months differ by one."""
    return year(date_col) * 12 + F.month(date_col) - 1
