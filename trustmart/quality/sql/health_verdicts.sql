-- The health report without its time stamp and free text.
WITH latest AS (
    SELECT max(date_day) AS last_day, arg_max(order_lines, date_day) AS last_lines FROM mart_daily_revenue
), metrics(check_name, metric_value) AS (
    SELECT 'freshness_days_stale', (DATE '2025-09-01' - last_day)::DOUBLE FROM latest
    UNION ALL SELECT 'volume_latest_vs_trailing_avg', max(last_lines) / (sum(order_lines) / count(*))
        FROM latest JOIN mart_daily_revenue ON last_day - date_day BETWEEN 1 AND 28
    UNION ALL SELECT 'null_rate_revenue', sum((revenue_usd IS NULL)::INT) / count(*) FROM mart_daily_revenue
    UNION ALL SELECT 'null_rate_customer_email', sum((email IS NULL)::INT) / count(*) FROM mart_customer_lifetime_value
    UNION ALL SELECT 'orphan_order_rate', sum(is_orphan_order::INT) / count(*) FROM enriched_lines
)
SELECT check_name, CASE WHEN metric_value BETWEEN low AND high THEN 'PASS' ELSE 'FAIL' END AS status, metric_value
FROM metrics JOIN health_bounds USING (check_name)
