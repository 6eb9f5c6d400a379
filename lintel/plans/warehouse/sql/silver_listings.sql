-- The listings that break no bound, with their metrics.
-- uses: filled_listings AS filled_rows, judged_rows
SELECT
    kept.* EXCLUDE (reasons, ingestion_timestamp) REPLACE (
        round(kept.surface_m2)::int AS surface_m2,
        round(kept.num_rooms)::int AS num_rooms,
        round(kept.num_bathrooms)::int AS num_bathrooms,
        round(kept.floor)::int AS floor,
        round(kept.year_built)::int AS year_built
    ),
    extract(year FROM kept.listing_date)::int AS listing_year,
    extract(month FROM kept.listing_date)::int AS listing_month,
    extract(quarter FROM kept.listing_date)::int AS listing_quarter,
    round((kept.price / kept.surface_m2)::decimal(38, 8), 2)::double AS price_per_m2,
    2026 - kept.year_built AS property_age,
    date_diff('day', kept.listing_date, DATE '2026-06-30')::int AS days_on_market,
    kept.ingestion_timestamp
FROM judged_rows AS kept
WHERE reasons IS NULL
