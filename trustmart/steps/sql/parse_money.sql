SELECT product_id, unit_price_raw, price::VARCHAR::DOUBLE AS unit_price_usd FROM catalog_rows WHERE synced_at IS NULL
