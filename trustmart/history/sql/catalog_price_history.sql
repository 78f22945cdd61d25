WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY synced_at)
        - row_number() OVER (PARTITION BY product_id, list_price ORDER BY synced_at) AS island
    FROM list_prices
), periods AS (
    SELECT product_id, min(synced_at) AS valid_from, list_price::VARCHAR::DOUBLE AS unit_price_usd, count(*) AS syncs
    FROM islands GROUP BY product_id, list_price, island
)
SELECT
    product_id, valid_from, lead(valid_from) OVER in_time AS valid_to,
    unit_price_usd, lag(unit_price_usd) OVER in_time AS previous_price_usd, syncs
FROM periods
WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from)
