-- Per city, the listings whose last readable price is below or above their first.
-- uses: followed_versions
SELECT
    city,
    count(*) AS listing_count,
    count(*) FILTER (prices[-1] < prices[1]) AS cut_count,
    count(*) FILTER (prices[-1] > prices[1]) AS raised_count,
    median(1 - prices[-1] / prices[1]) FILTER (prices[-1] < prices[1]) AS median_cut
FROM (
    SELECT
        list(price ORDER BY ingestion_timestamp) AS prices,
        last(city ORDER BY ingestion_timestamp) AS city
    FROM followed_versions
    WHERE NOT is_withdrawn AND price > 0
    GROUP BY listing_id
)
GROUP BY city
