-- Each distinct bronze record with its first load time and its number of copies.
SELECT * EXCLUDE (ingestion_timestamp), min(ingestion_timestamp) AS ingestion_timestamp, count(*) AS copies
FROM raw_listings
GROUP BY ALL
