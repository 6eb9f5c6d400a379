-- The star that a full rebuild makes of the active listings, joined without losing a row of any table.
-- uses: current_listings AS raw_listings, fact_measures, location_statistics, gold_dim_property, gold_dim_time
SELECT
    listing_key, price, fact_measures.surface_m2, price_segment, days_on_market, country, city, neighborhood,
    listing_count_neighborhood, listing_count_city, avg_price_city, property_type, num_rooms, condition, energy_rating,
    listing_date, is_weekend
FROM fact_measures
FULL JOIN gold_dim_property ON fact_measures.property_key IS NOT DISTINCT FROM gold_dim_property.property_key
FULL JOIN location_statistics USING (country, city, neighborhood)
FULL JOIN gold_dim_time USING (time_key)
