-- The facts that have a price per square metre.
SELECT * EXCLUDE (created_at), price / surface_m2 AS unit_price
FROM mart_facts
WHERE isfinite(price) AND price > 0 AND surface_m2 > 0
