SELECT product_id, clean_category AS category FROM catalog_rows WHERE synced_at IS NULL
