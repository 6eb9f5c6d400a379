-- Per delivery day, the updates captured over 48 hours before the newest one of earlier days.
-- uses: feed_messages
SELECT
    batch_date,
    cutoff,
    count(*) AS update_count,
    count(*) FILTER (ingestion_timestamp < cutoff) AS late_count,
    min(ingestion_timestamp) FILTER (ingestion_timestamp < cutoff) AS oldest_late
FROM (
    SELECT
        *,
        (SELECT max(ingestion_timestamp) FROM listing_updates WHERE batch_date < this.batch_date) - INTERVAL 48 HOUR
            AS cutoff
    FROM feed_messages AS this
)
GROUP BY ALL
