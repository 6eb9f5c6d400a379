-- Every fact with the latest row of each dimension.
SELECT
    listing_key, price, surface_m2, country, city, neighborhood, property_type, num_rooms, year_built, condition,
    energy_rating, listing_date
FROM mart_facts
LEFT JOIN (
    SELECT DISTINCT ON (location_key) * FROM mart_locations ORDER BY created_at DESC, COLUMNS(*) NULLS FIRST
) USING (location_key)
LEFT JOIN (
    SELECT DISTINCT ON (property_key) *
    FROM (SELECT * EXCLUDE (surface_m2, num_bathrooms, floor, heating_type, parking) FROM mart_properties)
    ORDER BY created_at DESC, COLUMNS(*) NULLS FIRST
) USING (property_key)
LEFT JOIN (
    SELECT DISTINCT ON (time_key) * FROM mart_dates ORDER BY created_at DESC, listing_date NULLS FIRST
) USING (time_key)
