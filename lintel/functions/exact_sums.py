"""Exact sums of doubles that support incremental addition and subtraction without rounding error.

In a running floating-point total, adding and later subtracting a very large value permanently loses the smaller
values. To avoid this, each value is represented as an integer multiple of a power-of-two unit chosen by its magnitude,
and these scaled integers are summed separately for each exponent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, lit, log2, when

_EXPONENT_STEP = 8
_FRACTION_BITS = 54
_MIN_EXPONENT = -1074


def unit_exponent(value: Column) -> Column:
    """Return the base-2 exponent used to scale a finite value, or null if the value is zero or null."""
    magnitude = floor(log2(F.abs(value)) / _EXPONENT_STEP) * _EXPONENT_STEP
    return when(
        value != 0, greatest(magnitude - _FRACTION_BITS, lit(_MIN_EXPONENT))
    ).cast("int")


def to_units(value: Column, exponent: Column) -> Column:
    """Convert a value to an exact scaled integer below 2**63, so 10**19 of them can be summed without overflow."""
    return (value / F.pow(2.0, exponent)).cast("bigint").cast("decimal(38, 0)")


def from_units(units: Column, exponent: Column) -> Column:
    """Convert a sum of scaled integers back to a double."""
    return units.cast("double") * F.pow(2.0, exponent)
