SELECT stg_orders.*, first_seen, last_seen
FROM stg_orders
JOIN (SELECT order_line_id AS id, min(extract_date) AS first_seen,
    max(extract_date) AS last_seen FROM raw_orders GROUP BY id)
    ON id IS NOT DISTINCT FROM order_line_id
