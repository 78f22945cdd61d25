SELECT *, 'static' AS rate_basis FROM mart_daily_revenue WHERE date_day NOT BETWEEN '2025-01-01' AND '2025-03-31'
UNION ALL
SELECT date_day, orders, order_lines, total::DOUBLE, (((200 * total)::HUGEINT + orders) // (2 * orders)) / 100, 'daily'
FROM mart_daily_revenue
JOIN (
    SELECT s.order_date AS date_day, sum(d.line_revenue_usd::DECIMAL(28, 2)) AS total
    FROM sales AS s JOIN convert_currency_daily AS d ON s.order_line_id IS NOT DISTINCT FROM d.order_line_id
    GROUP BY ALL
) USING (date_day)
WHERE date_day BETWEEN '2025-01-01' AND '2025-03-31'
