-- The categories and places of every bronze row in their standard spelling.
-- uses: bronze_rows AS text_rows, typed_rows
SELECT
    listing_id, property_type, country, city, neighborhood, condition, heating_type, parking, energy_rating,
    ingestion_timestamp
FROM typed_rows
