-- Every bronze date by the first of six formats that fits.
WITH tried AS (
    SELECT
        listing_id,
        listing_date AS raw_date,
        [
            CASE WHEN year(reading) >= 1 THEN reading::date END
            FOR reading IN [
                try_strptime(regexp_extract(day_text, '^(\d{4}-\d\d-\d\d)([ T]|$)', 1), '%Y-%m-%d'),
                try_strptime(regexp_extract(day_text, '^\d\d/\d\d/\d{4}$'), '%m/%d/%Y'),
                try_strptime(regexp_extract(day_text, '^\d\d-[A-Za-z]{3}-\d{4}$'), '%d-%b-%Y'),
                try_strptime(regexp_extract(day_text, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y'),
                try_strptime(regexp_extract(day_text, '^\d\d\.\d\d\.\d{4}$'), '%d.%m.%Y'),
                try_strptime(regexp_extract(day_text, '^\d{4}/\d\d/\d\d$'), '%Y/%m/%d')
            ]
        ] AS readings
    FROM (SELECT *, trim(listing_date, ' ') AS day_text FROM raw_listings)
)
SELECT
    listing_id,
    raw_date,
    readings[fit] AS listing_date,
    ['yyyy-MM-dd', 'MM/dd/yyyy', 'dd-MMM-yyyy', 'dd/MM/yyyy', 'dd.MM.yyyy', 'yyyy/MM/dd'][fit] AS matched_format,
    coalesce(readings[2] <> readings[4], false) AS ambiguous
FROM (SELECT *, list_position([reading IS NOT NULL FOR reading IN readings], true) AS fit FROM tried)
