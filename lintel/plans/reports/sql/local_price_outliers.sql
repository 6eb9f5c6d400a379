-- The listings beyond the interquartile fences of their city and property type.
-- uses: priced_facts
SELECT
    *,
    CASE WHEN unit_price < q1 - 1.5 * (q3 - q1) THEN 'low' WHEN unit_price > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
FROM (
    SELECT
        listing_key, country, city, property_type, unit_price,
        quantile_cont(unit_price, 0.25) OVER peers AS q1,
        quantile_cont(unit_price, 0.75) OVER peers AS q3
    FROM priced_facts JOIN mart_locations USING (location_key) JOIN mart_properties USING (property_key)
    WINDOW peers AS (PARTITION BY country, city, property_type)
    QUALIFY count(*) OVER peers >= 8
)
WHERE side IS NOT NULL
