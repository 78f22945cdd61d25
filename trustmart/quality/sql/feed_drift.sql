WITH cells AS (
    SELECT
        date_trunc('month', extract_date)::DATE AS extract_month,
        unnest(['currency', 'status', 'quantity', 'product_id']) AS column_name,
        unnest([currency, status, quantity::VARCHAR, product_id]) AS value
    FROM order_events
), paired AS (
    SELECT (extract_month + to_months(shift))::DATE AS this_month, column_name, value, sum(1 - shift) AS now,
        sum(shift) AS past
    FROM (SELECT *, unnest([0, 1]) AS shift FROM cells)
    GROUP BY ALL
), sized AS (
    SELECT *, sum(now) OVER same AS all_now, sum(past) OVER same AS all_past
    FROM paired WINDOW same AS (PARTITION BY this_month, column_name)
)
SELECT
    this_month AS extract_month, column_name,
    sum(abs(now * all_past - past * all_now)) / (2 * all_now * all_past) AS distance,
    count(*) FILTER (past = 0) AS new_values, count(*) FILTER (now = 0) AS gone_values
FROM sized
WHERE all_now > 0 AND all_past > 0
GROUP BY this_month, column_name, all_now, all_past
