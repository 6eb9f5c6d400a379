-- The silver listings whose city the postal directory knows only in other countries.
-- uses: silver_listings, typed_listings
SELECT
    silver.listing_id,
    silver.country,
    silver.city,
    string_agg(known.country, ',' ORDER BY known.country) AS known_countries,
    delivered.country IS NULL AS country_filled,
    delivered.city IS NULL AS city_filled
FROM silver_listings AS silver
JOIN typed_listings AS delivered ON silver.listing_id IS NOT DISTINCT FROM delivered.listing_id
JOIN (SELECT DISTINCT lower(trim(country, ' ')) AS country, lower(trim(city, ' ')) AS city FROM postal_places) AS known
    ON known.city = lower(silver.city) AND known.country <> ''
GROUP BY ALL
HAVING bool_and(known.country <> lower(silver.country))
