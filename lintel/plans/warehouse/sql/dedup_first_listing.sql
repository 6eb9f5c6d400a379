-- The first loaded row of each listing id and the number of its other rows; ties go to the smallest row.
SELECT DISTINCT ON (listing_id) *
FROM (SELECT *, count(*) OVER (PARTITION BY listing_id) - 1 AS removed_rows FROM raw_listings)
ORDER BY ingestion_timestamp, COLUMNS(*) NULLS FIRST
