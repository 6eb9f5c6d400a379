-- The listings that break a bound.
-- uses: filled_listings AS filled_rows, judged_rows
SELECT
    listing_id, price, surface_m2, num_rooms, num_bathrooms, floor, year_built, listing_date, reasons,
    year_built > 2026 AS negative_age
FROM judged_rows
WHERE reasons IS NOT NULL
