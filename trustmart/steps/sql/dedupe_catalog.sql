SELECT product_id, sku, product_name, category, unit_price_raw
FROM catalog_rows
WHERE synced_at IS NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY price DESC NULLS LAST, unit_price_raw DESC NULLS LAST, sku, product_name,
    category) = 1
