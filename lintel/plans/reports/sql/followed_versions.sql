-- The cleaned versions of the listings that have an id, one for each capture time.
-- uses: listing_versions AS text_rows, typed_rows
SELECT DISTINCT ON (listing_id, ingestion_timestamp) *
FROM typed_rows
WHERE trim(listing_id, ' ') <> ''
ORDER BY precedence
