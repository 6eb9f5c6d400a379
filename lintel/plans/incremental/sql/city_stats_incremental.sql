-- Counts and means of the active listings per city.
-- uses: current_listings AS text_rows, typed_rows
SELECT
    country,
    city,
    count(*) AS listing_count,
    avg(price) FILTER (price > 0) AS avg_price,
    avg(surface_m2) FILTER (surface_m2 > 0) AS avg_surface
FROM typed_rows
GROUP BY ALL
