-- All rows of bronze and the change feed. Among a listing's versions, the one with the lowest precedence wins.
SELECT
    * EXCLUDE (cells),
    row_number() OVER (
        ORDER BY
            ingestion_timestamp DESC,
            update_id DESC NULLS LAST,
            [(cell IS NOT NULL, coalesce(cell, '')) FOR cell IN cells]
    ) AS precedence
FROM (
    SELECT *, [*COLUMNS(* EXCLUDE (ingestion_timestamp, update_id, is_withdrawn))] AS cells
    FROM (
        SELECT *, NULL::bigint AS update_id, false AS is_withdrawn FROM raw_listings
        UNION ALL BY NAME
        SELECT * EXCLUDE (batch_date) FROM listing_updates
    )
)
