SELECT
    grouping(order_month, customer_country, product_category)::INTEGER AS level,
    order_month, customer_country, product_category,
    count(*) AS order_lines, count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) FILTER (NOT is_orphan_order) AS buyers, sum(amount)::DOUBLE AS revenue_usd
FROM sales
GROUP BY CUBE (order_month, customer_country, product_category)
HAVING count(*) > 0
