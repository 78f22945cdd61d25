WITH roles AS (
    SELECT date_trunc('month', created_at)::DATE AS order_month, country_at_purchase AS place,
        line_revenue_usd::DECIMAL(28, 2) AS then_usd, 0 AS now_usd
    FROM point_in_time_join WHERE status = 'completed'
    UNION ALL
    SELECT order_month, customer_country, 0, amount FROM sales
)
SELECT
    order_month, coalesce(place, 'Unmatched') AS country,
    coalesce(sum(then_usd), 0)::DOUBLE AS revenue_at_purchase_usd,
    coalesce(sum(now_usd), 0)::DOUBLE AS revenue_current_usd,
    (coalesce(sum(now_usd), 0) - coalesce(sum(then_usd), 0))::DOUBLE AS shift_usd
FROM roles
GROUP BY ALL
