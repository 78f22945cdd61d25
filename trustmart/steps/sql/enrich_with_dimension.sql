SELECT order_line_id, product_id, sku, unit_price_usd AS list_price_usd, category IS NULL AS is_unknown_product
FROM valid_lines LEFT JOIN stg_products USING (product_id)
