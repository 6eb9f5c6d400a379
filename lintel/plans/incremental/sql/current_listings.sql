-- The active listings after the whole change feed, in the shape of bronze.
-- uses: listing_upsert
SELECT * EXCLUDE (update_id) FROM listing_upsert
