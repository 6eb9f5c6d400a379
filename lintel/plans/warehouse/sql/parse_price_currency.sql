-- Amount, currency and parse status of every bronze price.
-- uses: marked_prices
SELECT * EXCLUDE (ingestion_timestamp) FROM marked_prices
