"""Parsing and segmentation of asking prices."""

from __future__ import annotations

from string import ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    replace,
    translate,
    when,
)

from lintel.functions.numbers import finite_or_null, is_plain_integer, parse_double
from lintel.functions.text import upper_case, replace_synonyms

# Characters stripped from a price before parsing: uppercase currency codes, spaces and thousands separators.
PRICE_NOISE = f"{ascii_uppercase} ,"
PRICE_NOISE_WITH_SIGNS = f"{PRICE_NOISE}$€£"

CURRENCY_SIGNS = {"$": "USD", "€": "EUR", "£": "GBP"}

# Exclusive upper bound of each price segment. All other prices, including null, fall into the top segment.
PRICE_SEGMENTS = {"BUDGET": 100_000, "MID": 300_000, "PREMIUM": 600_000}
TOP_SEGMENT = "LUXURY"

_CURRENCY_MARKER = "(?:[$€£]|[A-Za-z]{3})"
_AMOUNT = r"-?[0-9]++(?:\.[0-9]++)?"


class Money(NamedTuple):
    """Amount, currency and parse status of a price string."""

    amount: Column
    currency: Column
    status: Column


def parse_price(text: Column, noise: str = PRICE_NOISE) -> Column:
    """Parse a price as a double after stripping the ``noise`` characters. The currency is discarded."""
    return when(is_plain_integer(text), _parse_integer_amount(text)).otherwise(
        parse_double(translate(text, noise, ""))
    )


def parse_money(text: Column) -> Money:
    """Parse a decimal amount with at most one currency symbol or three-letter code as a prefix or suffix.

    ``status`` is ``ok``, ``missing`` or ``invalid``; amount and currency are null unless it is ``ok``.
    """
    cleaned = replace(replace(text, lit(" ")), lit(","))
    is_integer = is_plain_integer(text)
    is_well_formed = cleaned.rlike(
        rf"\A(?:{_AMOUNT}{_CURRENCY_MARKER}?|{_CURRENCY_MARKER}{_AMOUNT})\z"
    )
    extracted_amount = finite_or_null(
        regexp_extract(cleaned, _AMOUNT, 0).try_cast("double")
    )
    amount = when(is_integer, _parse_integer_amount(text)).when(
        is_well_formed, extracted_amount
    )
    currency = when(
        ~is_integer,
        replace_synonyms(
            upper_case(regexp_extract(cleaned, _CURRENCY_MARKER, 0)), CURRENCY_SIGNS
        ),
    )
    status = (
        when(amount.isNotNull(), "ok")
        .when(cleaned != "", "invalid")
        .otherwise("missing")
    )
    return Money(amount, when(amount.isNotNull(), currency), status)


def price_segment(price: Column) -> Column:
    """Return the name of the segment the price falls into."""
    return coalesce(
        *(when(price < limit, name) for name, limit in PRICE_SEGMENTS.items()),
        lit(TOP_SEGMENT),
    )


def _parse_integer_amount(digits: Column) -> Column:
    return digits.try_cast("bigint").cast("double")
