-- The median ratio of unit price to that of peers, per feature value.
-- uses: priced_facts
SELECT feature, feature_value, count(*) AS listing_count, median(ratio) AS median_ratio
FROM (
    SELECT condition, heating_type, parking, energy_rating, unit_price / median(unit_price) OVER peers AS ratio
    FROM priced_facts JOIN mart_properties USING (property_key)
    WHERE location_key IS NOT NULL AND property_type IS NOT NULL
    WINDOW peers AS (PARTITION BY location_key, property_type)
    QUALIFY count(*) OVER peers >= 3
) UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (condition, heating_type, parking, energy_rating))
GROUP BY ALL
