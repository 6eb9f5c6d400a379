-- The fact table with the three place names instead of the location key, whose values are arbitrary.
-- uses: silver_listings, price_segments
SELECT
    listing_id AS listing_key, country, city, neighborhood, listing_id AS property_key,
    strftime(listing_date, '%Y%m%d')::int AS time_key, price, price_per_m2, surface_m2, days_on_market, price_segment
FROM silver_listings JOIN price_segments ON price >= lowest AND price < highest
