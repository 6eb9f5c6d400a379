-- All of bronze.
SELECT * FROM raw_listings
