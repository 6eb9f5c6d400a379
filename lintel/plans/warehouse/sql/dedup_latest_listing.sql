-- The last loaded row of each listing id; ties go to the smallest row.
SELECT DISTINCT ON (listing_id) *
FROM raw_listings
ORDER BY ingestion_timestamp DESC, COLUMNS(*) NULLS FIRST
