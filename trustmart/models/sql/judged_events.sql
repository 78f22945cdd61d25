-- Order events with their rank among the copies of their line, their first defect and their exact USD amounts.
SELECT
    *,
    row_number() OVER (
        PARTITION BY order_line_id
        ORDER BY created_at DESC NULLS LAST, order_id, customer_id, product_id, quantity, unit_price, currency, status
    ) AS copy_rank,
    CASE
        WHEN order_id IS NULL THEN 'missing_order_id'
        WHEN created_at IS NULL THEN 'bad_timestamp'
        WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
        WHEN unit_price IS NULL OR unit_price < 0 THEN 'bad_price'
    END AS defect,
    created_at::DATE AS order_date,
    date_trunc('month', created_at)::DATE AS order_month,
    unit_price * CASE currency WHEN 'USD' THEN 1.00 WHEN 'EUR' THEN 1.08 WHEN 'GBP' THEN 1.27 END AS price_usd,
    round(quantity * price_usd, 2)::DECIMAL(28, 2) AS amount
FROM order_events
