SELECT
    order_date,
    CASE
        WHEN order_line_id IS NULL THEN 'missing_line_id'
        WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM stg_customers)
            THEN 'unmatched_customer'
        WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM stg_products) THEN 'unmatched_product'
        WHEN currency IS NULL OR currency NOT IN ('USD', 'EUR', 'GBP') THEN 'bad_currency'
        WHEN status NOT IN ('completed', 'cancelled', 'refunded', 'pending') THEN 'bad_status'
        WHEN order_date > DATE '2025-09-01' THEN 'future_date'
        ELSE 'released'
    END AS outcome,
    count(*) AS order_lines,
    (sum(amount) FILTER (status = 'completed'))::DOUBLE AS revenue_usd
FROM valid_lines
GROUP BY 1, 2
