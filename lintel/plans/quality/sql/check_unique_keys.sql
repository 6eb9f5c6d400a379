-- The keys that occur in more than one row of their table.
WITH keyed AS (
    SELECT 'raw_listings' AS table_name, listing_id AS key_value, dense_rank() OVER (ORDER BY content) AS variant
    FROM (SELECT * EXCLUDE (ingestion_timestamp) FROM raw_listings) AS content
    UNION ALL
    SELECT 'mart_facts', listing_key, dense_rank() OVER (ORDER BY content)
    FROM (SELECT * EXCLUDE (created_at) FROM mart_facts) AS content
    UNION ALL
    SELECT 'mart_properties', property_key, dense_rank() OVER (ORDER BY content)
    FROM (SELECT * EXCLUDE (created_at) FROM mart_properties) AS content
    UNION ALL
    SELECT 'mart_locations', location_key::varchar, dense_rank() OVER (ORDER BY content)
    FROM (SELECT * EXCLUDE (created_at) FROM mart_locations) AS content
    UNION ALL
    SELECT 'mart_dates', time_key::varchar, dense_rank() OVER (ORDER BY content)
    FROM (SELECT * EXCLUDE (created_at) FROM mart_dates) AS content
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT variant) AS distinct_rows
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
