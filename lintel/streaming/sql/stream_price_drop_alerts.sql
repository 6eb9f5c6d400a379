-- The accepted prices that are at least five percent below the one accepted before.
-- uses: feed_messages AS text_rows, typed_rows
WITH accepted AS (
    SELECT *, row_number() OVER arrival AS turn
    FROM typed_rows
    WHERE NOT is_withdrawn AND trim(listing_id, ' ') <> '' AND price > 0
    WINDOW arrival AS (PARTITION BY listing_id ORDER BY batch_date, ingestion_timestamp, update_id)
    QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER arrival
)
SELECT
    update_id,
    listing_id,
    ingestion_timestamp,
    lag(price) OVER (PARTITION BY listing_id ORDER BY turn) AS old_price,
    price AS new_price
FROM accepted
QUALIFY 20 * new_price <= 19 * old_price
