-- The ten newest rows of bronze and of silver.
-- uses: silver_listings
SELECT
    layer,
    row_number() OVER (
        PARTITION BY layer ORDER BY ingestion_timestamp DESC, listing_id, property_type, country, city, neighborhood
    )::int AS row_no,
    listing_id, property_type, country, city, neighborhood, ingestion_timestamp
FROM (SELECT 'bronze' AS layer, * FROM raw_listings UNION ALL BY NAME SELECT 'silver' AS layer, * FROM silver_listings)
QUALIFY row_no <= 10
