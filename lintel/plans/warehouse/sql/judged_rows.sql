-- The rows of filled_rows, which the using statement defines, with the bounds that each breaks; null if none.
SELECT
    *,
    nullif(concat_ws(
        ',',
        if(price > 0, NULL, 'price'),
        if(surface_m2 BETWEEN 20 AND 1000, NULL, 'surface_m2'),
        if(num_rooms BETWEEN 1 AND 10, NULL, 'num_rooms'),
        if(num_bathrooms BETWEEN 1 AND 5, NULL, 'num_bathrooms'),
        if(floor BETWEEN 0 AND 30, NULL, 'floor'),
        if(year_built BETWEEN 1850 AND 2026, NULL, 'year_built'),
        if(listing_date <= DATE '2026-06-30', NULL, 'listing_date')
    ), '') AS reasons
FROM filled_rows
