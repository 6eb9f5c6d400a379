-- Each listing with the listings that it is connected to, by following the links between all pairs.
-- uses: unambiguous_listings
WITH RECURSIVE links AS (
    SELECT a.listing_key AS origin, b.listing_key AS target
    FROM unambiguous_listings AS a
    JOIN unambiguous_listings AS b USING (location_key, property_type, num_rooms, floor, year_built)
    WHERE abs(a.surface_m2::bigint - b.surface_m2) <= 1
        AND abs(a.listing_date - b.listing_date) <= 60
        AND isfinite(a.price) AND a.price > 0
        AND isfinite(b.price) AND b.price > 0
        AND 20 * least(a.price, b.price) >= 19 * greatest(a.price, b.price)
),
reached (start, listing_key) AS (
    SELECT listing_key, listing_key FROM unambiguous_listings
    UNION
    SELECT start, target FROM reached JOIN links ON origin = listing_key
)
SELECT start AS listing_key, min(listing_key) AS home_key, count(*) AS home_listings, min(listing_date) AS first_listed
FROM reached JOIN unambiguous_listings USING (listing_key)
GROUP BY start
