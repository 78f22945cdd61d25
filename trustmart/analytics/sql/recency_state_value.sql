-- Lists every buyer-month and finds the values by iteration; 0.99 ** 4000 is below a double's precision.
WITH RECURSIVE states AS (
    SELECT
        customer_id, order_month,
        least(date_diff('month', max(order_month) FILTER (spent IS NOT NULL) OVER in_time, order_month), 12)::INTEGER
            AS state,
        lead(spent) OVER in_time AS spent_next
    FROM buyer_calendar
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY order_month)
), model AS (
    SELECT list(coalesce(reward, 0) ORDER BY s) AS reward, list(coalesce(buys, 0) ORDER BY s) AS buys,
        list(coalesce(1 - buys, 0) ORDER BY s) AS waits
    FROM range(13) AS all_states(s)
    LEFT JOIN (
        SELECT state, sum(spent_next)::DOUBLE / count(*) AS reward, count(spent_next) / count(*) AS buys
        FROM states WHERE order_month < DATE '2025-08-01' GROUP BY state
    ) ON state = s
), sweeps AS (
    SELECT 0 AS sweep, reward AS worth, reward, buys, waits FROM model
    UNION ALL
    SELECT
        sweep + 1,
        list_transform(range(1, 14),
            lambda s: reward[s] + 0.99 * (buys[s] * worth[1] + waits[s] * worth[least(s + 1, 13)])),
        reward, buys, waits
    FROM sweeps WHERE sweep < 4000
)
SELECT customer_id, state, (SELECT worth FROM sweeps WHERE sweep = 4000)[state + 1] AS future_value_usd
FROM states WHERE order_month = DATE '2025-08-01'
