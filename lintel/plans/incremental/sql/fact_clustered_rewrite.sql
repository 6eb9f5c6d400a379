-- Rows, locations and total price of the facts per month.
SELECT
    (SELECT date_trunc('month', min(listing_date))::date FROM mart_dates WHERE time_key = fact.time_key) AS month_start,
    count(*) AS row_count,
    count(DISTINCT location_key) AS location_count,
    sum(price) FILTER (isfinite(price)) AS total_price
FROM mart_facts AS fact
GROUP BY month_start
