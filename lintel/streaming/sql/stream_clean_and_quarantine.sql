-- Each offer in the change feed with its route and the bounds that it breaks.
-- uses: filled_messages AS filled_rows, judged_rows
SELECT * EXCLUDE (reasons), if(reasons IS NULL, 'clean', 'quarantine') AS route, reasons FROM judged_rows
