-- Updates and withdrawals per city in every seven-day window.
-- uses: feed_messages
SELECT
    ingestion_timestamp::date - days_before::int AS window_start,
    nullif(lower(trim(city, ' ')), '') AS city,
    count(*) AS update_count,
    count(*) FILTER (is_withdrawn) AS withdrawal_count
FROM (SELECT *, unnest(range(7)) AS days_before FROM feed_messages)
WHERE batch_date - ingestion_timestamp::date <= 14
GROUP BY ALL
