"""Column lists and schema definitions for the input tables."""

# Columns of a raw listing, in bronze table order.
TEXT_COLUMNS = (
    "listing_id",
    "property_type",
    "country",
    "city",
    "neighborhood",
    "surface_m2",
    "num_rooms",
    "num_bathrooms",
    "floor",
    "year_built",
    "price",
    "listing_date",
    "condition",
    "heating_type",
    "parking",
    "energy_rating",
)
BRONZE_COLUMNS = (*TEXT_COLUMNS, "ingestion_timestamp")
ATTRIBUTE_COLUMNS = TEXT_COLUMNS[1:]

CITY = ("country", "city")
LOCATION_COLUMNS = (*CITY, "neighborhood")
FEATURE_COLUMNS = ("condition", "heating_type", "parking", "energy_rating")
CATEGORY_COLUMNS = ("property_type", *LOCATION_COLUMNS, *FEATURE_COLUMNS)
COUNT_COLUMNS = ("num_rooms", "num_bathrooms", "floor", "year_built")
NUMBER_COLUMNS = ("surface_m2", *COUNT_COLUMNS, "price")

_TEXT_FIELDS = ", ".join(f"{name} string" for name in TEXT_COLUMNS)
BRONZE_SCHEMA = f"{_TEXT_FIELDS}, ingestion_timestamp timestamp_ntz"
UPDATE_SCHEMA = (
    f"update_id bigint, batch_date date, is_withdrawn boolean, {BRONZE_SCHEMA}"
)

INPUT_SCHEMAS = {
    "raw_listings": BRONZE_SCHEMA,
    "listing_updates": UPDATE_SCHEMA,
    "listing_files": "file_id bigint, file_name string, received_at timestamp_ntz, content string",
    "mart_facts": (
        "listing_key string, location_key bigint, property_key string, time_key bigint, price double, "
        "surface_m2 int, created_at timestamp_ntz"
    ),
    "mart_properties": (
        "property_key string, property_type string, surface_m2 int, num_rooms int, num_bathrooms int, floor int, "
        "year_built int, condition string, heating_type string, parking string, energy_rating string, "
        "created_at timestamp_ntz"
    ),
    "mart_locations": "location_key bigint, country string, city string, neighborhood string, created_at timestamp_ntz",
    "mart_dates": "time_key bigint, listing_date date, created_at timestamp_ntz",
    "postal_places": (
        "place_id bigint, country string, city string, neighborhood string, postal_code string, latitude double, "
        "longitude double"
    ),
    "fx_rates": "rate_date date, currency string, eur_per_unit double, published_at timestamp_ntz",
}
