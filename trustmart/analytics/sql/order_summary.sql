SELECT
    order_id,
    first(l.customer_id ORDER BY created_at, l.customer_id) FILTER (l.customer_id IS NOT NULL) AS customer_id,
    min(created_at) AS first_created_at, max(created_at) AS last_created_at,
    count(*) AS order_lines, count(*) FILTER (status = 'completed') AS completed_lines,
    count(DISTINCT product_id) AS products,
    coalesce(sum(amount) FILTER (status = 'completed'), 0)::DOUBLE AS revenue_usd,
    coalesce(sum(amount) FILTER (status = 'refunded'), 0)::DOUBLE AS refunded_usd,
    count(DISTINCT l.customer_id) > 1 OR count(DISTINCT currency) > 1 AS is_inconsistent
FROM valid_lines AS l
GROUP BY order_id
