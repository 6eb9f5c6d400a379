-- The listings that have exactly one row in the join of facts, properties and dates.
SELECT
    listing_key, location_key, price, mart_facts.surface_m2, property_type, num_rooms, floor, year_built, listing_date
FROM mart_facts JOIN mart_properties USING (property_key) JOIN mart_dates USING (time_key)
QUALIFY count(listing_key) OVER (PARTITION BY listing_key) = 1
