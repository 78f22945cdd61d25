-- The revenue of each known customer in each month in which they bought before today.
SELECT
    customer_id, order_month, coalesce(sum(amount), 0) AS spent,
    min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
FROM sales
WHERE NOT is_orphan_order AND order_date < DATE '2025-09-01'
GROUP BY customer_id, order_month
