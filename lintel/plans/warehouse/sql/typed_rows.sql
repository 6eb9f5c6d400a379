-- The rows of text_rows, which the using statement defines, standardized and typed.
WITH tidied AS (
    SELECT
        *,
        [nullif(lower(trim(name, ' ')), '') FOR name IN [property_type, condition, heating_type, parking]] AS words,
        [
            array_to_string(
                [
                    upper(piece[1]) || piece[2:]
                    FOR piece IN regexp_extract_all(
                        lower(nullif(trim(name, ' '), '')),
                        '(?:[^[:space:][:punct:]]|[''`=])+|[[:space:][:punct:]]'
                    )
                ],
                ''
            )
            FOR name IN [country, city, neighborhood]
        ] AS places,
        [
            CASE
                WHEN regexp_full_match(digits, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    AND isfinite(try_cast(digits AS double))
                THEN try_cast(digits AS double)
            END
            FOR digits IN [
                surface_m2, num_rooms, num_bathrooms, floor, year_built, regexp_replace(price, '[A-Z ,]', '', 'g')
            ]
        ] AS numbers,
        trim(listing_date, ' ') AS day_text
    FROM text_rows
)
SELECT * EXCLUDE (words, places, numbers, day_text) REPLACE (
    if(words[1] = 'apt', 'apartment', words[1]) AS property_type,
    words[2] AS condition,
    words[3] AS heating_type,
    MAP {'yes': 'YES', 'true': 'YES', '1': 'YES', 'no': 'NO', 'false': 'NO', '0': 'NO'}[words[4]] AS parking,
    upper(nullif(trim(energy_rating, ' '), '')) AS energy_rating,
    places[1] AS country,
    places[2] AS city,
    places[3] AS neighborhood,
    numbers[1] AS surface_m2,
    try_cast(round(numbers[2]) AS bigint) AS num_rooms,
    try_cast(round(numbers[3]) AS bigint) AS num_bathrooms,
    try_cast(round(numbers[4]) AS bigint) AS floor,
    try_cast(round(numbers[5]) AS bigint) AS year_built,
    numbers[6] AS price,
    CASE
        WHEN regexp_matches(day_text, '^0000|[-/]0000$') THEN NULL
        WHEN regexp_full_match(
            day_text,
            '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?'
        ) THEN try_strptime(day_text[:10], '%Y-%m-%d')
        WHEN regexp_full_match(day_text, '\d\d/\d\d/\d{4}') THEN try_strptime(day_text, '%m/%d/%Y')
        WHEN regexp_full_match(day_text, '\d\d-[A-Za-z]{3}-\d{4}') THEN try_strptime(day_text, '%d-%b-%Y')
    END::date AS listing_date
)
FROM tidied
