-- Totals of the fact table by country and price segment.
-- uses: fact_measures
SELECT
    country, price_segment, count(*) AS listing_count, sum(price) AS total_price,
    sum(days_on_market)::bigint AS total_days_on_market
FROM fact_measures
GROUP BY ALL
