-- Surfaces and prices filled from the same city and type, else the same city, else all listings.
-- uses: typed_listings
WITH cells AS (
    SELECT listing_id, city, property_type, field, if(number > 0, number, NULL) AS given
    FROM typed_listings UNPIVOT INCLUDE NULLS (number FOR field IN (surface_m2, price))
),
offered AS (
    SELECT
        listing_id,
        field,
        [
            given,
            if(city || property_type IS NOT NULL AND count(given) OVER peers >= 5, median(given) OVER peers, NULL),
            if(city IS NOT NULL AND count(given) OVER town >= 5, median(given) OVER town, NULL),
            median(given) OVER (PARTITION BY field)
        ] AS offers
    FROM cells
    WINDOW peers AS (PARTITION BY field, city, property_type), town AS (PARTITION BY field, city)
),
chosen AS (
    SELECT
        listing_id,
        field,
        list_position([offer IS NOT NULL FOR offer IN offers], true) AS taken,
        offers[taken] AS number,
        coalesce(['given', 'city_type', 'city', 'global'][taken], 'none') AS origin
    FROM offered
)
SELECT
    listing_id,
    max(number) FILTER (field = 'surface_m2') AS surface_m2,
    max(origin) FILTER (field = 'surface_m2') AS surface_source,
    max(number) FILTER (field = 'price') AS price,
    max(origin) FILTER (field = 'price') AS price_source
FROM chosen
GROUP BY listing_id
