-- Each typed listing (own) beside the statistics that can fill its gaps: medians (mid), and the most common
-- values of its city (near) and of all listings (wide).
-- uses: typed_listings, number_medians
WITH cells AS (
    UNPIVOT (SELECT city AS town, * FROM typed_listings)
    ON property_type, country, city, neighborhood, condition, heating_type, energy_rating INTO NAME field VALUE word
),
near AS (
    SELECT town, map_from_entries(list((field, word))) AS near
    FROM (
        SELECT DISTINCT ON (town, field) town, field, word
        FROM cells GROUP BY town, field, word ORDER BY count(*) DESC, word
    )
    GROUP BY town
),
wide AS (
    SELECT DISTINCT ON (field) field, word FROM cells GROUP BY field, word ORDER BY count(*) DESC, word
)
SELECT
    own,
    (SELECT number_medians FROM number_medians) AS mid,
    near.near,
    (SELECT map_from_entries(list((field, word))) FROM wide) AS wide
FROM typed_listings AS own
LEFT JOIN near ON own.city IS NOT DISTINCT FROM near.town
