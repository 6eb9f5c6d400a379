-- The delivery that counts for each file name, and its records.
-- uses: delivered_listings
SELECT
    file_name, file_id, deliveries,
    count(ingestion_timestamp) AS rows_stored,
    count(DISTINCT listing_id) AS distinct_listings
FROM (
    SELECT file_name, last(file_id ORDER BY received_at, file_id) AS file_id, count(*) AS deliveries
    FROM listing_files
    GROUP BY file_name
)
LEFT JOIN delivered_listings USING (file_id)
GROUP BY ALL
