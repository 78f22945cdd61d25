-- The average is rounded in whole cents, because DuckDB divides decimals as doubles.
SELECT
    order_date AS date_day, count(DISTINCT order_id) AS orders, count(*) AS order_lines,
    sum(amount)::DOUBLE AS revenue_usd,
    (((200 * sum(amount))::HUGEINT + orders) // (2 * orders)) / 100 AS avg_order_value_usd
FROM sales
GROUP BY order_date
