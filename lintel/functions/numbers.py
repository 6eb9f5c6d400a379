"""Numeric parsing helpers. Unparseable input becomes null regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, get, rint, shiftright, signum, sort_array, when

# Spark's cast also accepts "NaN", "85d" and "0x1p3", so validate the format first.
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_PLAIN_INTEGER = r"\A[0-9]{1,18}\z"


def is_finite(number: Column | str) -> Column:
    """Return whether the number is neither NaN nor infinite, or null for null input."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Return the number if it is finite, otherwise null."""
    return when(is_finite(number), number)


def positive_or_null(number: Column) -> Column:
    """Return the number if it is finite and positive, otherwise null."""
    return when((number > 0) & is_finite(number), number)


def is_plain_integer(text: Column) -> Column:
    """Return whether the text is just 1 to 18 digits. This common case fits in 64 bits and only needs a cast."""
    return text.rlike(_PLAIN_INTEGER)


def parse_double(text: Column) -> Column:
    """Parse a decimal number with an optional sign and exponent."""
    return when(text.rlike(_NUMBER), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a number in the ``parse_double`` format and round it half away from zero to a 64-bit integer.

    Rounding uses a decimal cast to avoid precision loss. Extreme exponents are handled before the cast because
    expanding them would be slow.
    """
    magnitude = F.abs(parse_double(text))
    return (
        when(is_plain_integer(text), text.try_cast("bigint"))
        .when(magnitude < 0.25, 0)
        .when(magnitude < 1e19, text.try_cast("decimal(38, 0)").try_cast("bigint"))
    )


def round_cents(number: Column) -> Column:
    """Round to two decimal places, half away from zero.

    Floating-point error is rounded off first, so a quotient or mean that falls exactly on a half cent always rounds
    away from zero, regardless of summation order.
    """
    cents = rint(F.abs(number) * 1e8) / 1e6
    return when(cents < 2**52, signum(number) * floor(cents + 0.5) / 100).otherwise(
        number
    )


def array_median(values: Column) -> Column:
    """Return the median of a small array, or null if it is empty."""
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2
