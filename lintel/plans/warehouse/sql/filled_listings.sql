-- The latest version of each listing with its gaps filled, as of 2026-06-30.
-- uses: fill_candidates
SELECT
    own.listing_id,
    coalesce(own.property_type, near['property_type'], wide['property_type'], 'unknown') AS property_type,
    coalesce(own.country, near['country'], wide['country'], 'UNKNOWN') AS country,
    coalesce(own.city, wide['city'], 'UNKNOWN') AS city,
    coalesce(own.neighborhood, near['neighborhood'], 'UNKNOWN') AS neighborhood,
    coalesce(own.surface_m2, mid.surface_m2) AS surface_m2,
    coalesce(own.num_rooms, mid.num_rooms) AS num_rooms,
    coalesce(own.num_bathrooms, mid.num_bathrooms) AS num_bathrooms,
    coalesce(own.floor, mid.floor, 0) AS floor,
    coalesce(own.year_built, mid.year_built, 2000) AS year_built,
    coalesce(own.price, mid.price, 100000) AS price,
    coalesce(own.listing_date, DATE '2026-06-30') AS listing_date,
    coalesce(own.condition, near['condition'], wide['condition'], 'unknown') AS condition,
    coalesce(own.heating_type, near['heating_type'], wide['heating_type'], 'unknown') AS heating_type,
    coalesce(own.parking, 'NO') AS parking,
    coalesce(own.energy_rating, near['energy_rating'], wide['energy_rating'], 'UNKNOWN') AS energy_rating,
    own.ingestion_timestamp
FROM fill_candidates
