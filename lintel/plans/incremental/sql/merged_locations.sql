-- The outcome of merging silver's locations into the stored dimension, without the new keys, which are arbitrary.
-- uses: silver_listings
SELECT
    country, city, neighborhood,
    min(location_key) AS stored_key,
    CASE WHEN bool_and(is_stored) THEN 'kept' WHEN bool_or(is_stored) THEN 'matched' ELSE 'inserted' END AS status,
    count(*) FILTER (NOT is_stored) AS new_listings
FROM (SELECT *, true AS is_stored FROM mart_locations UNION ALL BY NAME SELECT *, false AS is_stored FROM silver_listings)
GROUP BY ALL
