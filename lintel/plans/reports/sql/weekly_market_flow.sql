-- Per week and city, the listings whose state at the end of the week differs from the one before.
-- uses: followed_versions
WITH states AS (
    SELECT DISTINCT ON (listing_id, week_start)
        listing_id, date_trunc('week', ingestion_timestamp)::date AS week_start, city, NOT is_withdrawn AS is_active
    FROM followed_versions
    ORDER BY ingestion_timestamp DESC
),
changes AS (
    SELECT
        *,
        lag(is_active, 1, false) OVER in_time AS was_active,
        lag(city) OVER in_time AS old_city,
        count(*) FILTER (is_active) OVER in_time AS active_weeks
    FROM states
    WINDOW in_time AS (PARTITION BY listing_id ORDER BY week_start)
    QUALIFY is_active <> was_active OR city IS DISTINCT FROM old_city
)
SELECT
    week_start,
    place AS city,
    count(*) FILTER (change = 1 AND active_weeks = 1) AS new_listings,
    count(*) FILTER (change = 1 AND active_weeks > 1 AND NOT was_active) AS returned_listings,
    count(*) FILTER (change = 1 AND was_active) AS moved_in,
    count(*) FILTER (change = -1 AND is_active) AS moved_out,
    count(*) FILTER (change = -1 AND NOT is_active) AS withdrawn_listings,
    sum(change)::bigint AS net_change
FROM (
    SELECT *, city AS place, 1 AS change FROM changes WHERE is_active
    UNION ALL
    SELECT *, old_city, -1 FROM changes WHERE was_active
)
GROUP BY week_start, place
