-- The offers in the change feed, typed and filled with the medians of bronze.
-- uses: number_medians, feed_messages AS text_rows, typed_rows
SELECT
    update_id,
    listing_id,
    city,
    property_type,
    coalesce(surface_m2, mid.surface_m2) AS surface_m2,
    coalesce(num_rooms, mid.num_rooms) AS num_rooms,
    coalesce(num_bathrooms, mid.num_bathrooms) AS num_bathrooms,
    coalesce(floor, mid.floor, 0) AS floor,
    coalesce(year_built, mid.year_built, 2000) AS year_built,
    coalesce(price, mid.price, 100000) AS price,
    coalesce(listing_date, DATE '2026-06-30') AS listing_date
FROM (SELECT *, (SELECT number_medians FROM number_medians) AS mid FROM typed_rows WHERE NOT is_withdrawn)
