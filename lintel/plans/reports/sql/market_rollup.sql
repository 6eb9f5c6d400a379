-- Counts, means and medians at four geographic levels.
-- uses: priced_facts
SELECT
    MAP {0: 'neighborhood', 1: 'city', 3: 'country', 7: 'total'}[grouping(country, city, neighborhood)] AS geo_level,
    country,
    city,
    neighborhood,
    count(*) AS listing_count,
    avg(price) AS avg_price,
    median(price) AS median_price,
    median(unit_price) AS median_unit_price
FROM priced_facts JOIN mart_locations USING (location_key)
GROUP BY ROLLUP (country, city, neighborhood)
HAVING count(*) > 0
