-- The newest update of each listing and when the listing was first seen.
SELECT
    * EXCLUDE (update_id, batch_date, is_withdrawn),
    update_id,
    is_withdrawn,
    min(ingestion_timestamp) OVER (PARTITION BY listing_id) AS first_seen
FROM listing_updates
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY ingestion_timestamp DESC, update_id DESC) = 1
