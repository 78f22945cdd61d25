SELECT
    count(*) AS order_rows,
    (SELECT count(*) FROM raw_customers) AS customer_rows,
    (SELECT count(*) FROM raw_products) AS product_rows,
    count(order_line_id) - count(DISTINCT order_line_id) AS duplicate_lines,
    (SELECT count(email) - count(DISTINCT email) FROM dump_accounts WHERE extract_date IS NULL) AS duplicate_emails,
    (SELECT count(product_id) - count(DISTINCT product_id) FROM raw_products) AS duplicate_products,
    (SELECT count(*) - count(email) FROM dump_accounts WHERE extract_date IS NULL) AS missing_emails,
    (SELECT count(*) FROM raw_products WHERE coalesce(trim(category, ' '), '') = '') AS missing_categories,
    count(*) FILTER (quantity < 0) AS negative_quantities,
    count(*) - count(created_at) AS bad_timestamps,
    count(*) - count(customer_id) AS lines_without_customer,
    min(created_at)::DATE AS first_day,
    max(created_at)::DATE AS last_day
FROM order_events
