-- Each listing with its five most similar listings of the past year, by comparing all pairs.
-- uses: unambiguous_listings
WITH kept AS (
    FROM unambiguous_listings WHERE listing_date IS NOT NULL AND isfinite(price) AND price > 0 AND surface_m2 > 0
),
pairs AS (
    SELECT
        this.listing_key,
        this.surface_m2,
        other.listing_key AS other_key,
        other.price / other.surface_m2 AS unit_price,
        row_number() OVER (
            PARTITION BY this.listing_key
            ORDER BY abs(this.surface_m2 - other.surface_m2), other.listing_date DESC, other.listing_key
        ) AS place
    FROM kept AS this
    LEFT JOIN kept AS other
        ON this.location_key = other.location_key
        AND this.property_type = other.property_type
        AND this.num_rooms = other.num_rooms
        AND this.listing_date - other.listing_date BETWEEN 1 AND 365
    QUALIFY place <= 5
)
SELECT
    listing_key,
    count(other_key)::int AS comparable_count,
    string_agg(other_key, ',' ORDER BY place) AS comparable_keys,
    surface_m2 * median(unit_price) AS estimated_price
FROM pairs
GROUP BY listing_key, surface_m2
