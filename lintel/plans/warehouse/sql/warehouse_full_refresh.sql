-- Row counts and check failures of a warehouse built from the delivered files. A sound gold layer can fail only
-- the not-null checks on keys taken from a null listing id.
-- uses: bronze_csv_load AS raw_listings, silver_listings
WITH silver AS (
    SELECT
        count(*) AS listings,
        count(DISTINCT listing_date) AS days,
        count(DISTINCT (country, city, neighborhood)) AS places,
        count(*) - count(listing_id) AS without_id
    FROM silver_listings
),
bronze AS (
    SELECT
        coalesce(sum(versions), 0) AS records,
        count(listing_id) FILTER (versions > 1) AS repeated_ids,
        coalesce(sum(versions) FILTER (listing_id IS NULL), 0) AS records_without_id
    FROM (SELECT listing_id, count(*) AS versions FROM raw_listings GROUP BY ALL)
)
SELECT table_name, column_name, measure, amount::bigint AS amount
FROM bronze POSITIONAL JOIN silver, LATERAL (
    VALUES
        ('bronze', '*', 'rows', records),
        ('bronze', 'listing_id', 'unique', repeated_ids),
        ('bronze', 'listing_id', 'not_null', records_without_id),
        ('silver', '*', 'rows', listings),
        ('dim_time', '*', 'rows', days),
        ('dim_time', 'time_key', 'unique', 0),
        ('dim_time', 'time_key', 'not_null', 0),
        ('dim_location', '*', 'rows', places),
        ('dim_location', 'location_key', 'unique', 0),
        ('dim_location', 'location_key', 'not_null', 0),
        ('dim_property', '*', 'rows', listings),
        ('dim_property', 'property_key', 'unique', 0),
        ('dim_property', 'property_key', 'not_null', without_id),
        ('fact_listings', '*', 'rows', listings),
        ('fact_listings', 'listing_key', 'unique', 0),
        ('fact_listings', 'listing_key', 'not_null', without_id),
        ('fact_listings', 'location_key', 'not_null', 0),
        ('fact_listings', 'location_key', 'relationships', 0),
        ('fact_listings', 'property_key', 'not_null', without_id),
        ('fact_listings', 'property_key', 'relationships', 0),
        ('fact_listings', 'time_key', 'not_null', 0),
        ('fact_listings', 'time_key', 'relationships', 0),
        ('fact_listings', 'price', 'not_null', 0)
) AS report (table_name, column_name, measure, amount)
