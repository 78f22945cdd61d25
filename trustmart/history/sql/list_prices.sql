-- The highest price of each product at each sync time.
SELECT product_id, synced_at, max(price) AS list_price
FROM catalog_rows
WHERE synced_at IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
