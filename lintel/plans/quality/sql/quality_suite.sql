-- The number of failures of each declared check.
-- uses: check_unique_keys, check_row_rules, check_relationships
WITH keys (table_name, column_name, nulls) AS (
    SELECT 'raw_listings', 'listing_id', count(*) - count(listing_id) FROM raw_listings
    UNION ALL SELECT 'mart_locations', 'location_key', count(*) - count(location_key) FROM mart_locations
    UNION ALL SELECT 'mart_properties', 'property_key', count(*) - count(property_key) FROM mart_properties
    UNION ALL SELECT 'mart_dates', 'time_key', count(*) - count(time_key) FROM mart_dates
    UNION ALL SELECT 'mart_facts', 'listing_key', count(*) - count(listing_key) FROM mart_facts
),
results (table_name, column_name, check_name, failures) AS (
    SELECT table_name, column_name, 'not_null', nulls FROM keys
    UNION ALL
    SELECT table_name, column_name, 'unique', (SELECT count(*) FROM check_unique_keys WHERE table_name = keys.table_name)
    FROM keys
    UNION ALL
    SELECT 'mart_facts', name, 'not_null', (SELECT count(*) FROM check_row_rules WHERE rule_name = name || '_not_null')
    FROM unnest(['location_key', 'property_key', 'time_key', 'price']) AS required (name)
    UNION ALL
    SELECT 'mart_facts', name, 'relationships', (SELECT count(*) FROM check_relationships WHERE column_name = name)
    FROM unnest(['location_key', 'property_key', 'time_key']) AS referring (name)
)
SELECT *, failures = 0 AS passed FROM results
