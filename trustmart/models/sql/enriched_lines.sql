-- Valid lines with their customer and product.
SELECT
    valid_lines.*, stg_customers.country AS customer_country, stg_products.category AS product_category,
    stg_products.product_name, stg_customers.customer_id IS NULL AS is_orphan_order
FROM valid_lines
LEFT JOIN stg_customers USING (customer_id)
LEFT JOIN stg_products USING (product_id)
