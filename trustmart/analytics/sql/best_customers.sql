SELECT
    country, (row_number() OVER (PARTITION BY country ORDER BY lifetime_revenue_usd DESC, customer_id))::INTEGER
        AS position,
    customer_id, email, total_orders, lifetime_revenue_usd, days_since_last_order,
    lifetime_revenue_usd / nullif((sum(lifetime_revenue_usd::DECIMAL(28, 2)) OVER (PARTITION BY country))::DOUBLE, 0)
        AS country_share
FROM mart_customer_lifetime_value
WHERE lifetime_revenue_usd IS NOT NULL
QUALIFY position <= 100
