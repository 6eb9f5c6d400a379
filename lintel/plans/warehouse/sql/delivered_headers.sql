-- The normalized header of every delivered file that has one.
-- uses: delivered_records
SELECT file_id, [upper(regexp_replace(name, '^\s+|\s+$', '', 'g')) FOR name IN fields] AS names
FROM delivered_records
WHERE record_no = 1
