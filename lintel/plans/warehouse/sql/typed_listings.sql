-- The latest version of each listing, standardized and typed, with its gaps still open.
-- uses: dedup_latest_listing AS text_rows, typed_rows
SELECT * FROM typed_rows
