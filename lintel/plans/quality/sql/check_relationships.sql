-- Every fact row once for each of its keys that is absent from the dimension.
SELECT *
FROM (
    SELECT 'location_key' AS column_name, location_key::varchar AS key_value, listing_key
    FROM mart_facts ANTI JOIN mart_locations USING (location_key)
    UNION ALL
    SELECT 'property_key', property_key, listing_key FROM mart_facts ANTI JOIN mart_properties USING (property_key)
    UNION ALL
    SELECT 'time_key', time_key::varchar, listing_key FROM mart_facts ANTI JOIN mart_dates USING (time_key)
)
WHERE key_value IS NOT NULL
