-- The price segments, each from its lowest price up to but not including its highest.
SELECT *
FROM (
    VALUES
        ('BUDGET', '-inf'::double, 100000),
        ('MID', 100000, 300000),
        ('PREMIUM', 300000, 600000),
        ('LUXURY', 600000, 'inf'::double)
) AS segments (price_segment, lowest, highest)
