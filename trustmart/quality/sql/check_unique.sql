SELECT relation, column_name, value, count(*) AS row_count
FROM (
    SELECT 'raw_orders' AS relation, 'order_line_id' AS column_name, order_line_id AS value FROM raw_orders
    UNION ALL SELECT 'raw_customers', 'email', email FROM raw_customers
    UNION ALL SELECT 'raw_products', 'product_id', product_id FROM raw_products
    UNION ALL SELECT 'raw_products', 'sku', sku FROM raw_products
)
WHERE value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
