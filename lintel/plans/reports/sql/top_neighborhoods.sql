-- The three dearest neighborhoods of each city.
-- uses: priced_facts
SELECT
    country,
    city,
    row_number() OVER (PARTITION BY country, city ORDER BY median(unit_price) DESC, neighborhood)::int AS rank_no,
    neighborhood,
    count(*) AS listing_count,
    median(unit_price) AS median_unit_price
FROM priced_facts JOIN mart_locations USING (location_key)
WHERE country || city || neighborhood IS NOT NULL
GROUP BY country, city, neighborhood
HAVING count(*) >= 5
QUALIFY rank_no <= 3
