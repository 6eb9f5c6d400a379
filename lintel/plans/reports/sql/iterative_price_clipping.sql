-- What is left of each city's unit prices after clipping at three deviations up to twenty times.
-- uses: priced_facts
WITH RECURSIVE remaining AS (
    SELECT 0 AS step, country, city, unit_price, ln(unit_price) AS y
    FROM priced_facts JOIN mart_locations USING (location_key)
    UNION ALL
    SELECT step + 1, country, city, unit_price, y
    FROM remaining
    WHERE step < 20
    WINDOW town AS (PARTITION BY country, city)
    QUALIFY abs(y - avg(y) OVER town) <= 3 * stddev_pop(y) OVER town + 1e-10
),
steps AS (
    SELECT country, city, step, count(*) AS n, min(unit_price) AS low, max(unit_price) AS high, exp(avg(y)) AS typical
    FROM remaining
    GROUP BY ALL
)
SELECT
    country,
    city,
    max(n) AS row_count,
    min(n) AS kept_count,
    count(DISTINCT n)::int - 1 AS rounds,
    max(low) AS low_unit_price,
    min(high) AS high_unit_price,
    arg_max(typical, step) AS typical_unit_price
FROM steps
GROUP BY ALL
