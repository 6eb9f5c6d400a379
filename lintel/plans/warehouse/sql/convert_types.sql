-- The numbers and the date of every bronze row as typed values.
-- uses: bronze_rows AS text_rows, typed_rows
SELECT listing_id, surface_m2, num_rooms, num_bathrooms, floor, year_built, price, listing_date, ingestion_timestamp
FROM typed_rows
