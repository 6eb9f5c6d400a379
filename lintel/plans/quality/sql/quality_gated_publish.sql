-- What each policy for failed checks publishes and sets aside.
-- uses: quality_suite
WITH figures AS (
    SELECT
        (SELECT count(*) FROM quality_suite WHERE table_name = 'mart_facts' AND NOT passed)::int AS failed_checks,
        (SELECT count(*) FROM mart_facts) AS all_rows,
        count(*) AS sound_rows
    FROM (SELECT * FROM mart_facts QUALIFY count(listing_key) OVER (PARTITION BY listing_key) = 1)
    SEMI JOIN mart_locations USING (location_key)
    SEMI JOIN mart_properties USING (property_key)
    SEMI JOIN mart_dates USING (time_key)
    WHERE price IS NOT NULL
)
SELECT
    unnest(['report', 'stop', 'quarantine']) AS policy,
    failed_checks,
    unnest([all_rows, if(failed_checks = 0, all_rows, 0), sound_rows]) AS published_rows,
    unnest([0, 0, all_rows - sound_rows]) AS quarantined_rows
FROM figures
