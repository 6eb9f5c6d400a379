-- Daily shares of blank values in the change feed against the seven days before.
WITH days AS (
    SELECT
        batch_date,
        column_name,
        count(*) AS row_count,
        count(*) FILTER (coalesce(trim(cell, ' '), '') = '') AS missing_count
    FROM (SELECT DISTINCT * FROM listing_updates) UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (update_id, batch_date, is_withdrawn, ingestion_timestamp)))
    )
    GROUP BY ALL
),
compared AS (
    SELECT today.*, sum(earlier.missing_count) AS missing_before, sum(earlier.row_count) AS rows_before
    FROM days AS today
    LEFT JOIN days AS earlier
        ON earlier.column_name = today.column_name AND today.batch_date - earlier.batch_date BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT
    * EXCLUDE (missing_before, rows_before),
    missing_count / row_count AS missing_rate,
    missing_before / rows_before AS baseline_rate,
    coalesce(10 * (missing_count * rows_before - missing_before * row_count) > row_count * rows_before, false) AS is_alert
FROM compared
