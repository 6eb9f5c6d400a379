-- The active listings per city at each month end.
-- uses: listing_versions AS text_rows, typed_rows
SELECT month_end, city, count(*) AS active_listings, avg(price) FILTER (price > 0) AS avg_price
FROM (
    SELECT DISTINCT ON (month_end, listing_id) last_day(month_start) AS month_end, city, price, is_withdrawn
    FROM generate_series(DATE '2024-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) AS months (month_start)
    JOIN typed_rows ON ingestion_timestamp::date <= last_day(month_start)
    ORDER BY precedence
)
WHERE NOT is_withdrawn
GROUP BY ALL
