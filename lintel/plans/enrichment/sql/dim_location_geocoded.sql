-- Every location row with what the postal directory has under its names.
SELECT
    location_key,
    place.country,
    place.city,
    place.neighborhood,
    count(place_id) AS match_count,
    string_agg(DISTINCT postal_code, ',' ORDER BY postal_code) AS postal_codes,
    arg_min(latitude, place_id) FILTER (abs(latitude) <= 90 AND abs(longitude) <= 180) AS latitude,
    arg_min(longitude, place_id) FILTER (abs(latitude) <= 90 AND abs(longitude) <= 180) AS longitude
FROM (SELECT *, row_number() OVER () AS row_no FROM mart_locations) AS place
LEFT JOIN postal_places AS entry
    ON nullif(lower(trim(place.country, ' ')), '') = lower(trim(entry.country, ' '))
    AND nullif(lower(trim(place.city, ' ')), '') = lower(trim(entry.city, ' '))
    AND nullif(lower(trim(place.neighborhood, ' ')), '') = lower(trim(entry.neighborhood, ' '))
GROUP BY row_no, location_key, place.country, place.city, place.neighborhood
