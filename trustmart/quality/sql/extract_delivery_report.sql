WITH calendar AS (
    SELECT unnest(generate_series(min(extract_date), max(extract_date), INTERVAL 1 DAY))::DATE AS delivery_day
        FROM raw_orders
), delivered AS (
    SELECT *, extract_date - created_at::DATE AS delay,
        min(extract_date) OVER (PARTITION BY order_line_id) AS first_seen
    FROM order_events
)
SELECT
    delivery_day AS extract_date,
    count(first_seen) AS row_count,
    count(created_at) FILTER (created_text LIKE '%-%:%') AS iso_rows,
    count(created_at) FILTER (created_text LIKE '%/%') AS us_rows,
    count(created_at) FILTER (created_text NOT LIKE '%:%') AS date_only_rows,
    count(first_seen) - count(created_at) AS unreadable_rows,
    count(order_line_id) FILTER (first_seen < delivery_day) AS resent_rows,
    count(*) FILTER (delay > 0) AS late_rows,
    max(delay) FILTER (delay > 0) AS max_delay_days
FROM calendar LEFT JOIN delivered ON delivered.extract_date = delivery_day
GROUP BY delivery_day
