SELECT
    customer_id, count(*) AS purchase_days, sum(gap) / count(gap) AS mean_gap_days,
    median(gap)::DOUBLE AS median_gap_days,
    max(gap) AS max_gap_days, DATE '2025-09-01' - max(order_date) AS days_since_last_order,
    days_since_last_order > max_gap_days AS is_overdue
FROM (
    SELECT customer_id, order_date,
        order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM sales WHERE NOT is_orphan_order GROUP BY customer_id, order_date
)
GROUP BY customer_id
