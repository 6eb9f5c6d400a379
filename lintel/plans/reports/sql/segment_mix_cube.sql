-- The share of each price segment in every grouping by country and property type.
-- uses: price_segments
SELECT *, listing_count / sum(listing_count) OVER (PARTITION BY breakdown, country, property_type) AS share
FROM (
    SELECT
        ['country_type', 'country', 'type', 'all'][grouping(country, property_type) + 1] AS breakdown,
        country,
        property_type,
        price_segment,
        count(*) AS listing_count
    FROM (
        SELECT country, property_type, coalesce(price_segment, 'LUXURY') AS price_segment
        FROM mart_facts
        JOIN mart_locations USING (location_key)
        JOIN mart_properties USING (property_key)
        LEFT JOIN price_segments ON price >= lowest AND price < highest
    )
    GROUP BY price_segment, CUBE (country, property_type)
)
