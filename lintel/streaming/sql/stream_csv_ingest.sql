-- Every delivered record with the id of its file.
-- uses: delivered_listings
SELECT * FROM delivered_listings
