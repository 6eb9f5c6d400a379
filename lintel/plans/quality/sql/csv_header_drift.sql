-- The header names of each delivered file that are missing, unexpected or moved.
-- uses: delivered_headers
WITH names AS (
    SELECT DISTINCT file_id, expected, names AS found, unnest(expected || names) AS column_name
    FROM (
        SELECT
            *,
            [
                'LISTING_ID', 'PROPERTY_TYPE', 'COUNTRY', 'CITY', 'NEIGHBORHOOD', 'SURFACE_M2', 'NUM_ROOMS',
                'NUM_BATHROOMS', 'FLOOR', 'YEAR_BUILT', 'PRICE', 'LISTING_DATE', 'CONDITION', 'HEATING_TYPE',
                'PARKING', 'ENERGY_RATING'
            ] AS expected
        FROM delivered_headers
    )
),
placed AS (
    SELECT
        file_id,
        column_name,
        list_position(expected, column_name) AS expected_position,
        list_position(found, column_name) AS found_position
    FROM names
)
SELECT
    file_id,
    column_name,
    if(found_position IS NULL, 'missing', if(expected_position IS NULL, 'unexpected', 'moved')) AS drift,
    expected_position,
    found_position
FROM placed
WHERE expected_position IS DISTINCT FROM found_position
