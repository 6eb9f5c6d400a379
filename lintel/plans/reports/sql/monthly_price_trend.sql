-- Each city's monthly median unit price against the month and the year before.
-- uses: priced_facts
WITH months AS (
    SELECT
        country,
        city,
        date_trunc('month', listing_date)::date AS month_start,
        count(*) AS listing_count,
        median(unit_price) AS median_unit_price
    FROM priced_facts JOIN mart_locations USING (location_key) JOIN mart_dates USING (time_key)
    WHERE listing_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    this.median_unit_price / last_month.median_unit_price AS month_ratio,
    this.median_unit_price / last_year.median_unit_price AS year_ratio
FROM months AS this
LEFT JOIN months AS last_month
    ON (this.country, this.city) IS NOT DISTINCT FROM (last_month.country, last_month.city)
    AND last_month.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN months AS last_year
    ON (this.country, this.city) IS NOT DISTINCT FROM (last_year.country, last_year.city)
    AND last_year.month_start = this.month_start - INTERVAL 12 MONTH
