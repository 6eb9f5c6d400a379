-- Every fact row once for each row rule that it breaks.
SELECT *
FROM (
    SELECT
        unnest([
            if(listing_key IS NULL, 'listing_key_not_null', NULL),
            if(location_key IS NULL, 'location_key_not_null', NULL),
            if(property_key IS NULL, 'property_key_not_null', NULL),
            if(time_key IS NULL, 'time_key_not_null', NULL),
            if(price IS NULL, 'price_not_null', NULL),
            if(price <= 0 OR isnan(price), 'price_positive', NULL),
            if(surface_m2 <= 0, 'surface_positive', NULL)
        ]) AS rule_name,
        * EXCLUDE (created_at)
    FROM mart_facts
)
WHERE rule_name IS NOT NULL
