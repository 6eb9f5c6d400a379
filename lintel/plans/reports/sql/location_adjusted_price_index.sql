-- A quarterly index per country from five sweeps of median polish.
-- uses: priced_facts
WITH RECURSIVE polished AS (
    SELECT
        0 AS sweep, country, location_key, date_trunc('quarter', listing_date)::date AS quarter_start,
        ln(unit_price) AS y, 0::double AS effect
    FROM priced_facts JOIN mart_locations USING (location_key) JOIN mart_dates USING (time_key)
    WHERE country IS NOT NULL AND listing_date IS NOT NULL
    UNION ALL
    SELECT sweep + 1, country, location_key, quarter_start, y, median(y - place) OVER (PARTITION BY country, quarter_start)
    FROM (SELECT *, median(y - effect) OVER (PARTITION BY country, location_key) AS place FROM polished WHERE sweep < 5)
)
SELECT
    country,
    quarter_start,
    count(*) AS listing_count,
    100 * exp(effect - first(effect) OVER (PARTITION BY country ORDER BY quarter_start)) AS price_index
FROM polished
WHERE sweep = 5
GROUP BY country, quarter_start, effect
