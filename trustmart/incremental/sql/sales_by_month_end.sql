-- The completed lines as they were known at the end of each month in which rows were dated or delivered.
SELECT * FROM (
    SELECT known_month, judged_events.*
    FROM judged_events
    JOIN (
        SELECT order_month AS known_month FROM judged_events
        UNION SELECT date_trunc('month', extract_date)::DATE FROM raw_orders
        UNION SELECT unnest([DATE '2025-05-01', DATE '2025-06-01'])
    ) ON extract_date <= last_day(known_month)
    WHERE known_month <= (SELECT greatest(max(extract_date), DATE '2025-06-01') FROM raw_orders)
    QUALIFY copy_rank = min(copy_rank) OVER (PARTITION BY known_month, order_line_id)
)
WHERE defect IS NULL AND status = 'completed'
