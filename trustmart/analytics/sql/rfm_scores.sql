SELECT
    customer_id, days_since_last_order, total_orders, lifetime_revenue_usd,
    (1 + 5 * (rank() OVER (ORDER BY days_since_last_order DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY coalesce(lifetime_revenue_usd, 0)) - 1) // count(*) OVER ())::INTEGER
        AS monetary_score
FROM mart_customer_lifetime_value
