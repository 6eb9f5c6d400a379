-- Column and record counts of every delivered file.
-- uses: delivered_records, delivered_headers
SELECT
    file_id,
    file_name,
    coalesce(len(names), 0)::int AS header_columns,
    count(fields) AS rows_read,
    count(*) FILTER (len(fields) < len(names)) AS short_rows,
    count(*) FILTER (len(fields) > len(names)) AS long_rows,
    count(*) FILTER (contains(array_to_string(fields, ''), chr(10))) AS multiline_rows
FROM listing_files
LEFT JOIN delivered_headers USING (file_id)
LEFT JOIN (SELECT * FROM delivered_records WHERE record_no > 1) USING (file_id)
GROUP BY ALL
