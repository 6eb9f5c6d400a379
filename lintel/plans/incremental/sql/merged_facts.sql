-- The merged fact table. location_key is null where the merge has to make up a new one.
-- uses: fact_measures, merged_locations
SELECT
    listing_key, stored_key AS location_key, time_key::bigint AS time_key, price, surface_m2,
    if(listing_key IN (SELECT listing_key FROM mart_facts), 'updated', 'inserted') AS outcome
FROM fact_measures JOIN merged_locations USING (country, city, neighborhood)
WHERE listing_key IS NOT NULL
UNION ALL (
    SELECT DISTINCT ON (listing_key) listing_key, location_key, time_key, price, surface_m2, 'kept'
    FROM mart_facts ANTI JOIN fact_measures USING (listing_key)
    WHERE listing_key IS NOT NULL
    ORDER BY created_at DESC, price DESC, surface_m2 DESC, time_key DESC, location_key DESC
)
