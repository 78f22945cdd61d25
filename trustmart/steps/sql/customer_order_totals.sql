SELECT
    customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    count(DISTINCT order_id) AS total_orders, sum(amount)::DOUBLE AS lifetime_revenue_usd
FROM sales WHERE customer_id IS NOT NULL
GROUP BY customer_id
