-- The characteristics of the home behind each silver listing.
-- uses: silver_listings
SELECT
    listing_id AS property_key, property_type, surface_m2, num_rooms, num_bathrooms, floor, year_built, property_age,
    condition, heating_type, parking, energy_rating
FROM silver_listings
