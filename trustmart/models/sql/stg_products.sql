SELECT
    product_id, clean_sku AS sku, clean_name AS product_name, clean_category AS category,
    price::VARCHAR::DOUBLE AS unit_price_usd
FROM catalog_rows AS r
WHERE synced_at IS NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY unit_price_raw DESC NULLS LAST, r.sku, r.product_name, r.category) = 1
