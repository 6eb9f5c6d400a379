-- Silver, rebuilt in full from the active listings.
-- uses: current_listings AS raw_listings, silver_listings
SELECT * FROM silver_listings
