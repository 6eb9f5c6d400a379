-- The winning version of each listing, unless it is a withdrawal.
-- uses: listing_versions
SELECT * EXCLUDE (is_withdrawn, precedence)
FROM (SELECT DISTINCT ON (listing_id) * FROM listing_versions ORDER BY precedence)
WHERE NOT is_withdrawn
