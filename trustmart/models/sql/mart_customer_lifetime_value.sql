SELECT
    customer_id, email, country, signup_date,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    count(DISTINCT order_id) AS total_orders, sum(amount)::DOUBLE AS lifetime_revenue_usd,
    (((200 * sum(amount))::HUGEINT + total_orders) // (2 * total_orders)) / 100 AS avg_order_value_usd,
    DATE '2025-09-01' - last_order_date AS days_since_last_order
FROM sales JOIN stg_customers USING (customer_id)
GROUP BY customer_id, email, country, signup_date
