-- The distance between the category shares of bronze and of the change feed.
WITH sides AS (
    SELECT false AS is_new, * FROM raw_listings UNION ALL BY NAME SELECT DISTINCT true AS is_new, * FROM listing_updates
),
counts AS (
    SELECT
        column_name,
        nullif(lower(trim(cell, ' ')), '') AS category,
        count(*) FILTER (NOT is_new) / (SELECT nullif(count(*), 0) FROM sides WHERE NOT is_new) AS old_share,
        count(*) FILTER (is_new) / (SELECT nullif(count(*), 0) FROM sides WHERE is_new) AS new_share
    FROM sides UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (
            property_type, country, city, neighborhood, condition, heating_type, parking, energy_rating
        )
    )
    GROUP BY column_name, category
)
SELECT
    column_name,
    sum(abs(old_share - new_share)) / 2 AS distance,
    count(category) FILTER (coalesce(old_share, 0) = 0) AS new_values,
    count(category) FILTER (coalesce(new_share, 0) = 0) AS lost_values
FROM unnest(
    ['property_type', 'country', 'city', 'neighborhood', 'condition', 'heating_type', 'parking', 'energy_rating']
) AS compared (column_name)
LEFT JOIN counts USING (column_name)
GROUP BY ALL
