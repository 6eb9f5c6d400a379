-- Each listing's categories and places with their gaps filled.
-- uses: filled_listings
SELECT listing_id, property_type, country, city, neighborhood, condition, heating_type, parking, energy_rating
FROM filled_listings
