-- The inclusive bounds of each health check.
SELECT * FROM (VALUES
    ('freshness_days_stale', '-infinity'::DOUBLE, 2::DOUBLE),
    ('volume_latest_vs_trailing_avg', 0.5, 2),
    ('null_rate_revenue', 0, 0),
    ('null_rate_customer_email', 0, 0.15),
    ('orphan_order_rate', 0, 0.05)
) AS bounds(check_name, low, high)
