-- Each distinct change once.
SELECT DISTINCT * EXCLUDE (update_id, batch_date, is_withdrawn), is_withdrawn FROM listing_updates
