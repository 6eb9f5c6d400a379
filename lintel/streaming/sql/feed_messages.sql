-- Each message of the change feed once.
SELECT DISTINCT * FROM listing_updates
