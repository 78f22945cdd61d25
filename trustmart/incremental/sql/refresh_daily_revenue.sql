-- Builds the whole mart after each batch and compares it with the one before.
WITH batches AS (
    SELECT known_month, lag(known_month, 1, DATE '2025-05-01') OVER (ORDER BY known_month) AS batch_before
    FROM (SELECT DISTINCT date_trunc('month', extract_date)::DATE AS known_month FROM raw_orders)
    WHERE known_month >= DATE '2025-06-01'
), states AS (
    SELECT known_month, order_date, [count(DISTINCT order_id), count(*), coalesce(sum(amount), -1)] AS figures
    FROM sales_by_month_end GROUP BY ALL
), changes AS (
    SELECT now.order_date AS date_day, max(now.known_month) AS last_changed_batch
    FROM states AS now
    JOIN batches USING (known_month)
    LEFT JOIN states AS past ON past.known_month = batch_before AND past.order_date = now.order_date
    WHERE now.figures IS DISTINCT FROM past.figures
    GROUP BY ALL
)
SELECT * FROM mart_daily_revenue LEFT JOIN changes USING (date_day)
