-- Each listing's numbers and date with their gaps filled.
-- uses: filled_listings
SELECT listing_id, surface_m2, num_rooms, num_bathrooms, floor, year_built, price, listing_date FROM filled_listings
