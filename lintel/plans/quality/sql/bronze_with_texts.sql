-- The bronze rows, each with a copy of itself that typing leaves alone.
SELECT *, raw_listings AS texts FROM raw_listings
