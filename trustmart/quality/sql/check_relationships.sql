SELECT 'customer_id' AS column_name, order_line_id, customer_id AS missing_value
FROM enriched_lines WHERE customer_id IS NOT NULL AND is_orphan_order
UNION ALL
SELECT 'product_id', order_line_id, product_id
FROM enriched_lines WHERE product_id IS NOT NULL AND product_category IS NULL
