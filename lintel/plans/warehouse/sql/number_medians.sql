-- One row with the median of each number column.
-- uses: typed_listings
SELECT quantile_cont(COLUMNS('^(surface_m2|num_.*|floor|year_built|price)$')::double, 0.5) FROM typed_listings
