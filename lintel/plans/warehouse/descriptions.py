"""Warehouse table and column descriptions. ``Warehouse.register`` attaches them to the catalog views."""

from __future__ import annotations

from lintel.schema import TEXT_COLUMNS

TABLE_DESCRIPTIONS = {
    "bronze": "One row per delivered CSV record, unchanged. A listing has a row for every time it was sent.",
    "silver": "One row per realistic listing: its latest version, standardized, typed and with its gaps filled.",
    "outliers": "One row per listing that silver leaves out, with the bounds that it breaks.",
    "dim_time": "One row per day on which a listing is dated.",
    "dim_location": "One row per neighborhood that has listings, with the figures of its city.",
    "dim_property": "One row per listing, with the characteristics of its home.",
    "fact_listings": "One row per listing, with its measures and the keys of its three dimension rows.",
    "check_results": "One row per data check of the last run, with its number of failures.",
    "published_facts": "One row per fact that was released under a failure policy.",
    "quarantined_facts": "One row per fact that was held back, with the checks that it fails.",
}

_COLUMN_DESCRIPTIONS = {
    "listing_id": "Identifier of the listing, as its supplier wrote it and compared exactly",
    "property_type": "Kind of home, such as house, apartment or studio",
    "country": "Country in which the home lies",
    "city": "City in which the home lies; the same name can occur in two countries",
    "neighborhood": "Part of the city in which the home lies",
    "surface_m2": "Living area in square metres",
    "num_rooms": "Number of rooms",
    "num_bathrooms": "Number of bathrooms",
    "floor": "Storey of the home, with 0 for the ground floor",
    "year_built": "Year in which the building was finished",
    "price": "Asking price",
    "listing_date": "Day on which the home was first listed",
    "condition": "State of repair",
    "heating_type": "Kind of heating",
    "parking": "Whether the home has a parking space",
    "energy_rating": "Energy class, from A for the best to G",
    "ingestion_timestamp": "When this version of the listing was loaded",
    "listing_year": "Calendar year of the listing date",
    "listing_quarter": "Quarter of the listing date, from 1 to 4",
    "listing_month": "Month of the listing date, from 1 to 12",
    "price_per_m2": "Price divided by the unrounded surface, to the cent",
    "property_age": "Years from the unrounded building year to the as-of year of the run",
    "days_on_market": "Days from the listing date to the as-of date of the run",
    "processed_at": "When silver was built, in UTC",
    "created_at": "When the star was built, in UTC",
    "time_key": "Key of the time dimension: the listing date as the number YYYYMMDD",
    "month_name": "English name of the month, in three letters",
    "day_of_month": "Day within the month, from 1",
    "day_of_week": "Day within the week, from 0 for Sunday to 6 for Saturday",
    "day_name": "English name of the weekday, in three letters",
    "is_weekend": "Whether the day is a Saturday or a Sunday",
    "location_key": "Key of the location dimension: a hash of country, city and neighborhood",
    "listing_count_neighborhood": "Number of listings in the neighborhood",
    "listing_count_city": "Number of listings in the whole city",
    "avg_price_city": "Mean price of the city's listings, to the cent",
    "avg_surface_city": "Mean surface of the city's listings in square metres, to two decimals",
    "property_key": "Key of the property dimension: the listing id",
    "listing_key": "Key of the fact: the listing id",
    "price_segment": "BUDGET below 100,000, MID below 300,000, PREMIUM below 600,000, and otherwise LUXURY",
}


def describe_column(table: str, column: str) -> str | None:
    """Return the description of a table's column, or None for an undeclared column such as a supplier-specific one."""
    if column not in _COLUMN_DESCRIPTIONS:
        return None
    return _COLUMN_DESCRIPTIONS[column] + (
        ". Text as delivered." if table == "bronze" and column in TEXT_COLUMNS else "."
    )
