-- Survival curves, from one row for every week in which a listing was observed up to 2026-06-30.
-- uses: followed_versions
WITH listings AS (
    SELECT
        first(property_type ORDER BY ingestion_timestamp) AS property_type,
        min(day) AS offered,
        min(day) FILTER (is_withdrawn) AS withdrawn,
        coalesce((SELECT min(batch_date) FROM listing_updates), DATE '2026-06-30') AS feed_start
    FROM (
        SELECT *, ingestion_timestamp::date AS day
        FROM followed_versions
        QUALIFY bool_or(NOT is_withdrawn) OVER (PARTITION BY listing_id ORDER BY ingestion_timestamp)
    )
    WHERE day <= DATE '2026-06-30'
    GROUP BY listing_id
),
observed AS (
    SELECT *, unnest(generate_series((first_day - offered) // 7, (last_day - offered) // 7))::int AS week_no
    FROM (
        SELECT *, greatest(offered, feed_start) AS first_day, coalesce(withdrawn, DATE '2026-06-30') AS last_day
        FROM listings
    )
    WHERE offered IS NOT NULL AND first_day <= last_day
)
SELECT
    property_type,
    week_no,
    count(*) AS at_risk,
    count(*) FILTER ((withdrawn - offered) // 7 = week_no) AS withdrawals,
    product(1 - withdrawals / at_risk) OVER (PARTITION BY property_type ORDER BY week_no) AS still_listed
FROM observed
GROUP BY property_type, week_no
HAVING withdrawals > 0
