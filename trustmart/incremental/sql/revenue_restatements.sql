-- A month that ends after the last delivery is reported as it finally stands.
WITH reported AS (
    SELECT order_month, order_line_id, amount FROM sales_by_month_end WHERE known_month = order_month
    UNION ALL
    SELECT order_month, order_line_id, amount FROM sales
    WHERE order_month > (SELECT greatest(max(extract_date), DATE '2025-06-01') FROM raw_orders)
)
SELECT
    coalesce(r.order_month, f.order_month) AS order_month,
    coalesce(sum(r.amount), 0)::DOUBLE AS reported_usd,
    coalesce(sum(f.amount), 0)::DOUBLE AS final_usd,
    (coalesce(sum(f.amount), 0) - coalesce(sum(r.amount), 0))::DOUBLE AS restated_usd,
    count(*) FILTER (r.order_month IS NULL) AS added_lines,
    count(*) FILTER (f.order_month IS NULL) AS withdrawn_lines,
    count(*) FILTER (r.order_month = f.order_month AND r.amount IS DISTINCT FROM f.amount) AS changed_lines
FROM reported AS r
FULL JOIN sales AS f ON r.order_month = f.order_month AND r.order_line_id IS NOT DISTINCT FROM f.order_line_id
GROUP BY ALL
