SELECT
    product_id, category,
    coalesce(sum(quantity) FILTER (status = 'completed'), 0)::BIGINT AS units_sold,
    count(DISTINCT order_id) FILTER (status = 'completed') AS orders,
    count(DISTINCT customer_id) FILTER (status = 'completed') AS buyers,
    coalesce(sum(amount) FILTER (status = 'completed'), 0)::DOUBLE AS revenue_usd,
    max(order_date) FILTER (status = 'completed') AS last_sold,
    coalesce(sum(quantity) FILTER (status = 'refunded'), 0)::BIGINT AS units_refunded,
    units_refunded / nullif(units_sold, 0) AS return_rate
FROM stg_products LEFT JOIN valid_lines USING (product_id)
GROUP BY product_id, category
