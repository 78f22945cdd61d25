WITH sightings AS (
    SELECT customer_id, max(extract_date) AS last_dump, bool_or(extract_date IS NULL) AS is_in_crm
    FROM dump_accounts GROUP BY customer_id
)
SELECT
    customer_id, count(*) AS order_lines, coalesce(sum(amount), 0)::DOUBLE AS revenue_usd,
    max(order_date) AS last_order_date, last_dump,
    CASE is_in_crm WHEN true THEN 'merged_account' WHEN false THEN 'closed_account' ELSE 'never_seen' END AS cause
FROM sales LEFT JOIN sightings USING (customer_id)
WHERE is_orphan_order AND customer_id IS NOT NULL
GROUP BY customer_id, last_dump, is_in_crm
