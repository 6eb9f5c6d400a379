-- Every readable bronze price at the latest rate of the week up to its load day.
-- uses: marked_prices
SELECT
    listing_id,
    ingestion_timestamp,
    amount,
    coalesce(price.currency, 'EUR') AS currency,
    rate_date,
    if(coalesce(price.currency, 'EUR') = 'EUR', 1, eur_per_unit) AS rate,
    amount * rate AS price_eur
FROM (SELECT *, ingestion_timestamp::date AS load_day FROM marked_prices WHERE status = 'ok') AS price
LEFT JOIN LATERAL (
    SELECT rate_date, eur_per_unit
    FROM fx_rates
    WHERE fx_rates.currency = price.currency
        AND fx_rates.currency <> 'EUR'
        AND isfinite(eur_per_unit)
        AND eur_per_unit > 0
        AND load_day - rate_date BETWEEN 0 AND 7
    ORDER BY rate_date DESC, published_at DESC, eur_per_unit DESC
    LIMIT 1
) ON true
