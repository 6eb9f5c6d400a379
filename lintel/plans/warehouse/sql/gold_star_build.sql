-- Each fact with its main attributes from the three dimensions.
-- uses: fact_measures, location_statistics, gold_dim_property, gold_dim_time
SELECT
    listing_key, price, price_per_m2, price_segment, days_on_market, country, city, neighborhood, listing_count_city,
    avg_price_city, property_type, num_rooms, energy_rating, listing_date, day_name, is_weekend
FROM fact_measures
JOIN location_statistics USING (country, city, neighborhood)
JOIN gold_dim_property USING (property_key)
JOIN gold_dim_time USING (time_key)
