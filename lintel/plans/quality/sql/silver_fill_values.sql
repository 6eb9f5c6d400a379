-- The medians, and the most common values overall and in each city.
-- uses: typed_listings, number_medians
WITH cells AS (
    UNPIVOT (SELECT city AS town, * FROM typed_listings)
    ON property_type, country, city, neighborhood, condition, heating_type, energy_rating INTO NAME field VALUE word
)
SELECT field AS column_name, 'median' AS source, NULL::varchar AS city, NULL::varchar AS text_value, number_value
FROM (UNPIVOT number_medians ON COLUMNS(*) INTO NAME field VALUE number_value)
UNION ALL (
    SELECT DISTINCT ON (field) field, 'global_mode', NULL, word, NULL
    FROM cells WHERE field <> 'neighborhood' GROUP BY field, word ORDER BY count(*) DESC, word
)
UNION ALL (
    SELECT DISTINCT ON (town, field) field, 'city_mode', town, word, NULL
    FROM cells WHERE field <> 'city' GROUP BY town, field, word ORDER BY count(*) DESC, word
)
