-- The locations and listings within three kilometres of each location.
-- uses: dim_location_geocoded, priced_facts
WITH points AS (
    SELECT DISTINCT ON (location_key) location_key, radians(latitude) AS north, radians(longitude) AS east
    FROM dim_location_geocoded
    WHERE location_key IS NOT NULL AND latitude IS NOT NULL
    ORDER BY latitude, longitude
)
SELECT
    here.location_key,
    count(DISTINCT there.location_key) AS nearby_locations,
    count(price) AS listing_count,
    sum(price) / sum(surface_m2) AS unit_price
FROM points AS here
JOIN points AS there
    ON there.north BETWEEN here.north - 0.001 AND here.north + 0.001
    AND 2 * 6371 * asin(sqrt(least(
        1,
        sin((there.north - here.north) / 2) ^ 2
            + cos(here.north) * cos(there.north) * sin((there.east - here.east) / 2) ^ 2
    ))) <= 3
LEFT JOIN priced_facts ON priced_facts.location_key = there.location_key
GROUP BY here.location_key
