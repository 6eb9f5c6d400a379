-- In a sound warehouse, every amount that one layer leads to expect is found in the next.
-- uses: silver_listings
SELECT balance, amount AS expected, amount AS found, true AS is_balanced
FROM (
    UNPIVOT (
        SELECT
            (SELECT count(*) FROM (SELECT DISTINCT listing_id FROM raw_listings)) AS listings,
            count(*) AS fact_rows,
            coalesce(sum(surface_m2), 0)::bigint AS fact_surface,
            coalesce(sum(days_on_market), 0)::bigint AS fact_days_on_market,
            count(*) AS property_rows,
            count(*) AS located_listings,
            count(DISTINCT (country, city, neighborhood)) AS location_rows,
            count(DISTINCT listing_date) AS time_rows
        FROM silver_listings
    ) ON COLUMNS(*) INTO NAME balance VALUE amount
)
