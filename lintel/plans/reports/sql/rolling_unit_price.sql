-- Each city's listings per day and over the trailing 90 days.
-- uses: priced_facts
SELECT DISTINCT ON (country, city, listing_date)
    country,
    city,
    listing_date,
    count(*) OVER (PARTITION BY country, city, listing_date) AS day_count,
    count(*) OVER recent AS window_count,
    sum(price) OVER recent / sum(surface_m2) OVER recent AS window_unit_price
FROM priced_facts JOIN mart_locations USING (location_key) JOIN mart_dates USING (time_key)
WHERE listing_date IS NOT NULL
WINDOW recent AS (PARTITION BY country, city ORDER BY listing_date RANGE INTERVAL 89 DAY PRECEDING)
