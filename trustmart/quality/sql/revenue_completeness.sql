WITH arrivals AS (
    SELECT *, greatest(min(extract_date) OVER same_version - order_date, 0) AS delay_days
    FROM judged_events
    WINDOW same_version AS (
        PARTITION BY order_line_id, created_at, order_id, customer_id, product_id,
            quantity, unit_price, currency, status)
)
SELECT
    delay_days, count(*) AS order_lines, coalesce(sum(amount), 0)::DOUBLE AS revenue_usd,
    sum(count(*)) OVER by_then / sum(count(*)) OVER () AS lines_delivered,
    coalesce(sum(sum(amount)) OVER by_then, 0)::DOUBLE / nullif((sum(sum(amount)) OVER ())::DOUBLE, 0)
        AS revenue_delivered
FROM arrivals
WHERE copy_rank = 1 AND defect IS NULL AND status = 'completed' AND order_date <= DATE '2025-09-01' - 90
GROUP BY delay_days
WINDOW by_then AS (ORDER BY delay_days)
