-- Listings per country, numbered from the largest.
SELECT *, row_number() OVER (ORDER BY listing_count DESC, country NULLS LAST)::int AS row_no
FROM (SELECT country, count(*) AS listing_count FROM mart_facts JOIN mart_locations USING (location_key) GROUP BY ALL)
