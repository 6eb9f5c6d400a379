-- The calendar attributes of every date in silver.
-- uses: silver_listings
SELECT
    strftime(listing_date, '%Y%m%d')::int AS time_key,
    listing_date,
    any_value(listing_year) AS listing_year,
    any_value(listing_quarter) AS listing_quarter,
    any_value(listing_month) AS listing_month,
    strftime(listing_date, '%b') AS month_name,
    strftime(listing_date, '%d')::int AS day_of_month,
    strftime(listing_date, '%w')::int AS day_of_week,
    strftime(listing_date, '%a') AS day_name,
    isodow(listing_date) >= 6 AS is_weekend
FROM silver_listings
GROUP BY listing_date
