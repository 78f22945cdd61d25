SELECT
    product_id, count(*) AS row_count,
    min(price)::VARCHAR::DOUBLE AS lowest_price_usd, max(price)::VARCHAR::DOUBLE AS highest_price_usd,
    unit_price_usd AS kept_price_usd, (unit_price_usd = highest_price_usd) IS TRUE AS kept_is_highest
FROM catalog_rows JOIN stg_products USING (product_id)
WHERE synced_at IS NULL
GROUP BY product_id, unit_price_usd
HAVING count(DISTINCT price) > 1
