-- Every bronze row with its price text and its place among the versions of its listing; 1 is the one kept.
SELECT
    * EXCLUDE (cells),
    price AS raw_price,
    row_number() OVER (
        PARTITION BY listing_id
        ORDER BY ingestion_timestamp DESC, [(cell IS NOT NULL, coalesce(cell, '')) FOR cell IN cells]
    ) AS place
FROM (SELECT *, [*COLUMNS(* EXCLUDE (ingestion_timestamp))] AS cells FROM raw_listings)
