-- The bronze table that the delivered files give.
-- uses: delivered_listings
SELECT * EXCLUDE (file_id) FROM delivered_listings
