-- Every bronze price split into amount and currency.
WITH split AS (
    SELECT
        *,
        regexp_replace(price, '[ ,]', '', 'g') AS compact,
        regexp_extract(
            compact,
            '^([$€£]|[A-Za-z]{3})?(-?[0-9]+(?:\.[0-9]+)?)([$€£]|[A-Za-z]{3})?$',
            ['before', 'digits', 'after']
        ) AS part
    FROM raw_listings
),
judged AS (
    SELECT
        *,
        upper(nullif(concat(part.before, part.after), '')) AS marker,
        '' IN (coalesce(part.before, ''), coalesce(part.after, '')) AND isfinite(try_cast(part.digits AS double)) AS ok
    FROM split
)
SELECT
    listing_id,
    ingestion_timestamp,
    price AS raw_price,
    if(ok, try_cast(part.digits AS double), NULL) AS amount,
    if(ok, coalesce(MAP {'$': 'USD', '€': 'EUR', '£': 'GBP'}[marker], marker), NULL) AS currency,
    CASE WHEN coalesce(compact, '') = '' THEN 'missing' WHEN ok THEN 'ok' ELSE 'invalid' END AS status
FROM judged
