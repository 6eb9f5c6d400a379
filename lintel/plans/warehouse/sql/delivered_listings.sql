-- Every delivered record with its fields picked by its own file's header.
-- uses: delivered_records, delivered_headers
SELECT
    file_id,
    fields[list_position(names, 'LISTING_ID')] AS listing_id,
    fields[list_position(names, 'PROPERTY_TYPE')] AS property_type,
    fields[list_position(names, 'COUNTRY')] AS country,
    fields[list_position(names, 'CITY')] AS city,
    fields[list_position(names, 'NEIGHBORHOOD')] AS neighborhood,
    fields[list_position(names, 'SURFACE_M2')] AS surface_m2,
    fields[list_position(names, 'NUM_ROOMS')] AS num_rooms,
    fields[list_position(names, 'NUM_BATHROOMS')] AS num_bathrooms,
    fields[list_position(names, 'FLOOR')] AS floor,
    fields[list_position(names, 'YEAR_BUILT')] AS year_built,
    fields[list_position(names, 'PRICE')] AS price,
    fields[list_position(names, 'LISTING_DATE')] AS listing_date,
    fields[list_position(names, 'CONDITION')] AS condition,
    fields[list_position(names, 'HEATING_TYPE')] AS heating_type,
    fields[list_position(names, 'PARKING')] AS parking,
    fields[list_position(names, 'ENERGY_RATING')] AS energy_rating,
    received_at AS ingestion_timestamp
FROM delivered_records JOIN delivered_headers USING (file_id)
WHERE record_no > 1
