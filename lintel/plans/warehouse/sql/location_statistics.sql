-- The location dimension without its key, whose values are arbitrary.
-- uses: silver_listings
SELECT DISTINCT
    country,
    city,
    neighborhood,
    count(*) OVER (PARTITION BY country, city, neighborhood) AS listing_count_neighborhood,
    count(*) OVER town AS listing_count_city,
    round((avg(price) OVER town)::decimal(38, 8), 2)::double AS avg_price_city,
    round((avg(surface_m2) OVER town)::decimal(38, 8), 2)::double AS avg_surface_city
FROM silver_listings
WINDOW town AS (PARTITION BY country, city)
