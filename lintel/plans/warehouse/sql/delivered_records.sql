-- The fields of every record of every delivered file; record 1 is the header.
SELECT
    file_id,
    received_at,
    record_no,
    [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
FROM (
    SELECT file_id, received_at, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
    FROM (
        SELECT
            file_id,
            received_at,
            regexp_extract_all(
                regexp_replace(regexp_replace(content, '^\x{FEFF}', ''), '\r\n?', chr(10), 'g'),
                '(?:[^"\n]|"[^"]*")+'
            ) AS records
        FROM listing_files
    )
)
