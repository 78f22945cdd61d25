SELECT
    product_id, clean_sku AS sku, clean_name AS product_name, clean_category AS category,
    price::VARCHAR::DOUBLE AS unit_price_usd, synced_at,
    min(synced_at) OVER (PARTITION BY product_id) AS first_synced_at
FROM catalog_rows AS r
WHERE synced_at IS NOT NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY synced_at DESC, unit_price_raw DESC NULLS LAST, r.sku, r.product_name,
    r.category) = 1
