-- The mean finite price per property type.
SELECT
    property_type,
    count(*) AS listing_count,
    count(*) FILTER (isfinite(price)) AS priced_count,
    avg(price) FILTER (isfinite(price)) AS avg_price
FROM mart_facts JOIN mart_properties USING (property_key)
GROUP BY ALL
