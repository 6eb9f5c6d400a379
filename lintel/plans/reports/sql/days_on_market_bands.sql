-- Listings per property type by their days on the market at the end of 2023.
SELECT
    property_type,
    CASE
        WHEN days < 0 THEN 'future'
        WHEN days <= 30 THEN '0-30'
        WHEN days <= 90 THEN '31-90'
        WHEN days <= 180 THEN '91-180'
        WHEN days <= 365 THEN '181-365'
        ELSE '366+'
    END AS band,
    count(*) AS listing_count,
    count(*) / sum(count(*)) OVER (PARTITION BY property_type) AS share,
    avg(days) AS avg_days
FROM (
    SELECT property_type, DATE '2023-12-31' - listing_date AS days
    FROM mart_facts JOIN mart_properties USING (property_key) JOIN mart_dates USING (time_key)
    WHERE listing_date IS NOT NULL
)
GROUP BY property_type, band
