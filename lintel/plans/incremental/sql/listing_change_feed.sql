-- The listings that differ between bronze and the state after the change feed.
-- uses: dedup_latest_listing, current_listings
WITH snapshots AS (
    SELECT
        listing_id,
        any_value(cells) FILTER (NOT is_new) AS was,
        any_value(cells) FILTER (is_new) AS now,
        [
            'property_type', 'country', 'city', 'neighborhood', 'surface_m2', 'num_rooms', 'num_bathrooms', 'floor',
            'year_built', 'price', 'listing_date', 'condition', 'heating_type', 'parking', 'energy_rating'
        ] AS names
    FROM (
        SELECT listing_id, is_new, [*COLUMNS(* EXCLUDE (listing_id, is_new, ingestion_timestamp))] AS cells
        FROM (SELECT *, false AS is_new FROM dedup_latest_listing UNION ALL SELECT *, true FROM current_listings)
    )
    GROUP BY listing_id
)
SELECT
    listing_id,
    CASE WHEN was IS NULL THEN 'insert' WHEN now IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    CASE WHEN change_type = 'update' THEN
        array_to_string([names[n] FOR n IN range(1, 16) IF was[n] IS DISTINCT FROM now[n]], ',')
    END AS changed_columns,
    was[list_position(names, 'price')] AS old_price,
    now[list_position(names, 'price')] AS new_price
FROM snapshots
WHERE was IS DISTINCT FROM now
