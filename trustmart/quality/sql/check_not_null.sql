SELECT column_name, order_line_id, order_id, order_date, status
FROM (
    SELECT
        *,
        unnest(['order_line_id', 'order_id', 'order_date', 'customer_id', 'product_id', 'line_revenue_usd'])
            AS column_name,
        unnest([order_line_id, order_id, order_date::VARCHAR, customer_id, product_id, amount::VARCHAR]) AS value
    FROM valid_lines
)
WHERE value IS NULL
