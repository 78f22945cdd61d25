WITH calendar AS (
    SELECT d::DATE AS data_day FROM generate_series(DATE '2024-01-01', DATE '2025-08-31', INTERVAL 1 DAY) AS g(d)
), latest AS (
    SELECT data_day, max(date_day) AS last_day, arg_max(order_lines, date_day) AS last_lines,
        sum((revenue_usd IS NULL)::INT) / count(*) AS null_revenue
    FROM calendar JOIN mart_daily_revenue ON date_day <= data_day GROUP BY data_day
), line_days AS (
    SELECT order_date, count(*) AS n, sum(is_orphan_order::INT) AS orphans FROM enriched_lines GROUP BY order_date
), metrics(data_day, check_name, metric_value) AS (
    SELECT data_day, 'freshness_days_stale', (data_day + 1 - last_day)::DOUBLE FROM latest
    UNION ALL SELECT data_day, 'volume_latest_vs_trailing_avg', max(last_lines) / (sum(order_lines) / count(*))
        FROM latest JOIN mart_daily_revenue ON last_day - date_day BETWEEN 1 AND 28 GROUP BY data_day
    UNION ALL SELECT data_day, 'null_rate_revenue', null_revenue FROM latest
    UNION ALL SELECT data_day, 'null_rate_customer_email', sum((email IS NULL)::INT) / count(*)
        FROM calendar JOIN mart_customer_lifetime_value ON first_order_date <= data_day GROUP BY data_day
    UNION ALL SELECT data_day, 'orphan_order_rate', sum(orphans) / sum(n)
        FROM calendar JOIN line_days ON order_date <= data_day GROUP BY data_day
), slots AS (
    SELECT data_day, unnest((SELECT list(check_name) FROM health_bounds)) AS check_name FROM calendar
)
SELECT data_day, check_name, metric_value,
    CASE WHEN metric_value BETWEEN low AND high THEN 'PASS' ELSE 'FAIL' END AS status
FROM slots JOIN health_bounds USING (check_name) LEFT JOIN metrics USING (data_day, check_name)
