"""Business rules for cleaning listings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from lintel.functions.dates import parse_any_date
from lintel.functions.money import PRICE_NOISE, parse_price
from lintel.functions.numbers import parse_double, parse_integer
from lintel.functions.text import (
    lower_case,
    title_case,
    lookup_mapping,
    upper_case,
    replace_synonyms,
)
from lintel.operators.bounds import Bound
from lintel.operators.columns import apply_rules
from lintel.operators.impute import GLOBAL_MODE, GROUP_MODE, MEDIAN, FillRule, Imputer
from lintel.schema import COUNT_COLUMNS, NUMBER_COLUMNS

# Default reference date that the built-in queries use in place of the current date.
DEFAULT_AS_OF = date(2026, 6, 30)

# Source feed values mapped to their canonical warehouse values.
PROPERTY_TYPE_SYNONYMS = {"apt": "apartment"}
PARKING_SYNONYMS = {
    "yes": "YES",
    "true": "YES",
    "1": "YES",
    "no": "NO",
    "false": "NO",
    "0": "NO",
}

# Date formats in order of precedence: the defaults, and the full set seen in source feeds.
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd-MMM-yyyy")
ALL_DATE_FORMATS = (*DATE_FORMATS, "dd/MM/yyyy", "dd.MM.yyyy", "yyyy/MM/dd")

TEXT_RULES = {
    "property_type": lambda column: replace_synonyms(
        lower_case(column), PROPERTY_TYPE_SYNONYMS
    ),
    "country": title_case,
    "city": title_case,
    "neighborhood": title_case,
    "condition": lower_case,
    "heating_type": lower_case,
    "parking": lambda column: lookup_mapping(lower_case(column), PARKING_SYNONYMS),
    "energy_rating": upper_case,
}

TYPED_COLUMNS = (*NUMBER_COLUMNS, "listing_date")


def standardize(rows: DataFrame) -> DataFrame:
    """Standardize the categorical and location columns present in ``rows``. Blank values become null."""
    return apply_rules(rows, TEXT_RULES)


def parse_typed_columns(
    rows: DataFrame,
    price_noise: str = PRICE_NOISE,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Parse the numeric and date columns present in ``rows``. Unparseable values become null."""
    rules = {
        "surface_m2": parse_double,
        **dict.fromkeys(COUNT_COLUMNS, parse_integer),
        "price": lambda column: parse_price(column, price_noise),
        "listing_date": lambda column: parse_any_date(column, date_formats),
    }
    return apply_rules(rows, rules)


def clean(rows: DataFrame) -> DataFrame:
    """Standardize and parse the listing columns present in ``rows`` using the default rules."""
    return parse_typed_columns(standardize(rows))


@dataclass(frozen=True)
class SilverRules:
    """Cleaning rules for a silver build. ``as_of`` replaces the current date to make builds reproducible."""

    as_of: date
    keep_first_version: bool = False
    price_noise: str = PRICE_NOISE
    date_formats: Sequence[str] = DATE_FORMATS

    def clean(self, rows: DataFrame) -> DataFrame:
        """Standardize and parse the listing columns present in ``rows`` using the configured price and date rules."""
        return parse_typed_columns(
            standardize(rows), self.price_noise, self.date_formats
        )

    @property
    def imputer(self) -> Imputer:
        """Imputer that tries each listed statistic in order, then the constant. Group modes are computed per city."""
        city_then_global_mode = (GROUP_MODE, GLOBAL_MODE)
        fill_rules = {
            "property_type": FillRule(city_then_global_mode, "unknown"),
            "country": FillRule(city_then_global_mode, "UNKNOWN"),
            "city": FillRule([GLOBAL_MODE], "UNKNOWN"),
            "neighborhood": FillRule([GROUP_MODE], "UNKNOWN"),
            "surface_m2": FillRule([MEDIAN]),
            "num_rooms": FillRule([MEDIAN]),
            "num_bathrooms": FillRule([MEDIAN]),
            "floor": FillRule([MEDIAN], 0),
            "year_built": FillRule([MEDIAN], 2000),
            "price": FillRule([MEDIAN], 100_000),
            "listing_date": FillRule(constant=self.as_of),
            "condition": FillRule(city_then_global_mode, "unknown"),
            "heating_type": FillRule(city_then_global_mode, "unknown"),
            "parking": FillRule(constant="NO"),
            "energy_rating": FillRule(city_then_global_mode, "UNKNOWN"),
        }
        return Imputer(fill_rules, group="city")

    @property
    def bounds(self) -> dict[str, Bound]:
        """Valid range for each column, checked after imputation and before rounding."""
        return {
            "price": Bound(above=0),
            "surface_m2": Bound(20, 1000),
            "num_rooms": Bound(1, 10),
            "num_bathrooms": Bound(1, 5),
            "floor": Bound(0, 30),
            "year_built": Bound(1850, self.as_of.year),
            "listing_date": Bound(at_most=self.as_of),
        }
