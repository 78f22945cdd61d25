SELECT
    order_month, product_category, count(*) AS order_lines, count(list_price) AS listed_lines,
    count(*) FILTER (price_usd < list_price) AS discounted_lines,
    coalesce(sum(amount) FILTER (list_price IS NOT NULL), 0)::DOUBLE AS paid_usd,
    coalesce(sum(quantity * list_price), 0)::VARCHAR::DOUBLE AS list_usd,
    paid_usd / nullif(list_usd, 0) AS realization
FROM sales ASOF LEFT JOIN list_prices ON sales.product_id = list_prices.product_id AND created_at >= synced_at
WHERE amount IS NOT NULL
GROUP BY order_month, product_category
