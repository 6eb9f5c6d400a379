-- The texts that are not blank but become null when they are typed, counted by their shape.
-- uses: bronze_with_texts AS text_rows, typed_rows
SELECT
    column_name,
    regexp_replace(regexp_replace(lost, '[0-9]+', '9', 'g'), '\pL+', 'a', 'g') AS pattern,
    count(*) AS row_count,
    min(lost) AS example
FROM (
    SELECT column_name, trim(lost, ' ') AS lost
    FROM (
        UNPIVOT (
            SELECT
                if(surface_m2 IS NULL, texts.surface_m2, NULL) AS surface_m2,
                if(num_rooms IS NULL, texts.num_rooms, NULL) AS num_rooms,
                if(num_bathrooms IS NULL, texts.num_bathrooms, NULL) AS num_bathrooms,
                if(floor IS NULL, texts.floor, NULL) AS floor,
                if(year_built IS NULL, texts.year_built, NULL) AS year_built,
                if(price IS NULL, texts.price, NULL) AS price,
                if(listing_date IS NULL, texts.listing_date, NULL) AS listing_date,
                if(parking IS NULL, texts.parking, NULL) AS parking
            FROM typed_rows
        ) ON COLUMNS(*) INTO NAME column_name VALUE lost
    )
)
WHERE lost <> ''
GROUP BY column_name, pattern
