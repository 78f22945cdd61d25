WITH charts AS (
    SELECT
        order_month, product_category,
        (row_number() OVER (chart ORDER BY sum(amount) DESC, product_id))::INTEGER AS position,
        product_id, sum(amount)::DOUBLE AS revenue_usd,
        revenue_usd / nullif((sum(sum(amount)) OVER chart)::DOUBLE, 0) AS category_share
    FROM sales WHERE product_category IS NOT NULL AND amount IS NOT NULL
    GROUP BY order_month, product_category, product_id
    WINDOW chart AS (PARTITION BY order_month, product_category)
)
SELECT now.*, past.position AS previous_position
FROM charts AS now
LEFT JOIN charts AS past ON past.product_id = now.product_id AND past.order_month = now.order_month - INTERVAL 1 MONTH
WHERE now.position <= 10
