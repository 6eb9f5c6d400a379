-- A profile of every column of bronze and the stored star.
WITH declared (table_name, column_name, column_no, is_text) AS (
    SELECT 'raw_listings', column_name, row_number() OVER (), column_type = 'VARCHAR' FROM (DESCRIBE raw_listings)
    UNION ALL
    SELECT 'mart_facts', column_name, row_number() OVER (), column_type = 'VARCHAR' FROM (DESCRIBE mart_facts)
    UNION ALL
    SELECT 'mart_locations', column_name, row_number() OVER (), column_type = 'VARCHAR' FROM (DESCRIBE mart_locations)
    UNION ALL
    SELECT 'mart_properties', column_name, row_number() OVER (), column_type = 'VARCHAR' FROM (DESCRIBE mart_properties)
    UNION ALL
    SELECT 'mart_dates', column_name, row_number() OVER (), column_type = 'VARCHAR' FROM (DESCRIBE mart_dates)
),
cells (table_name, column_name, cell) AS (
    SELECT 'raw_listings', *
    FROM (SELECT COLUMNS(*)::varchar FROM raw_listings) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'mart_facts', *
    FROM (SELECT COLUMNS(*)::varchar FROM mart_facts) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'mart_locations', *
    FROM (SELECT COLUMNS(*)::varchar FROM mart_locations) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'mart_properties', *
    FROM (SELECT COLUMNS(*)::varchar FROM mart_properties) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'mart_dates', *
    FROM (SELECT COLUMNS(*)::varchar FROM mart_dates) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
),
counted AS (
    SELECT *, count(*) AS n FROM cells GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    column_no::int AS column_no,
    coalesce(sum(n), 0)::bigint AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::bigint AS null_count,
    count(DISTINCT if(NOT is_text AND cell = '-0.0', '0.0', cell)) AS distinct_count,
    if(is_text, coalesce(sum(n) FILTER (trim(cell, ' ') = ''), 0), NULL)::bigint AS blank_count,
    max(length(cell)) FILTER (is_text)::int AS max_length,
    first(cell ORDER BY n DESC, cell) FILTER (is_text AND cell IS NOT NULL) AS top_value,
    max(n) FILTER (is_text AND cell IS NOT NULL) AS top_count
FROM declared LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name, column_no, is_text
