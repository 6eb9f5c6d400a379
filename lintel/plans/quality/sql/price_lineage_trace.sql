-- What became of the price of every bronze row.
-- uses: fact_measures, ranked_bronze_rows AS text_rows, typed_rows
SELECT
    listing_id,
    ingestion_timestamp,
    raw_price,
    typed_rows.price AS parsed_price,
    CASE
        WHEN place > 1 THEN 'superseded'
        WHEN fact.price IS NULL THEN 'rejected'
        WHEN parsed_price IS NULL THEN 'imputed'
        ELSE 'carried'
    END AS fate,
    if(place = 1, fact.price, NULL) AS fact_price,
    if(place = 1, fact.price_segment, NULL) AS price_segment
FROM typed_rows
LEFT JOIN fact_measures AS fact ON listing_key IS NOT DISTINCT FROM listing_id
