-- How many values of each column were delivered, and how many each rule filled in.
-- uses: fill_candidates, silver_listings
WITH cells AS (
    SELECT *
    FROM (
        SELECT
            COLUMNS(* EXCLUDE (listing_id, ingestion_timestamp, own, mid, near, wide))::varchar,
            EXISTS (FROM silver_listings AS silver WHERE silver.listing_id IS NOT DISTINCT FROM own.listing_id) AS kept,
            MAP {
                'surface_m2': mid.surface_m2, 'num_rooms': mid.num_rooms, 'num_bathrooms': mid.num_bathrooms,
                'floor': mid.floor, 'year_built': mid.year_built, 'price': mid.price
            } AS medians,
            near,
            wide
        FROM (SELECT own.*, * FROM fill_candidates)
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (kept, medians, near, wide))))
)
SELECT
    column_name,
    CASE
        WHEN cell IS NOT NULL THEN 'given'
        WHEN medians[column_name] IS NOT NULL THEN 'median'
        WHEN column_name <> 'city' AND near[column_name] IS NOT NULL THEN 'city_mode'
        WHEN column_name <> 'neighborhood' AND wide[column_name] IS NOT NULL THEN 'global_mode'
        WHEN column_name IN ('surface_m2', 'num_rooms', 'num_bathrooms') THEN 'none'
        ELSE 'constant'
    END AS source,
    count(*) AS listing_count,
    count(*) FILTER (kept) AS kept_count
FROM cells
GROUP BY ALL
