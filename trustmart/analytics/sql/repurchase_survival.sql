WITH buyers AS (
    SELECT customer_country, list(DISTINCT order_date ORDER BY order_date) AS bought
    FROM sales WHERE NOT is_orphan_order AND order_date <= DATE '2025-08-31'
    GROUP BY customer_id, customer_country
), durations AS (
    SELECT customer_country, coalesce(bought[2], DATE '2025-08-31') - bought[1] AS duration_days,
        count(bought[2]) AS repurchased, count(*) - count(bought[2]) AS censored
    FROM buyers GROUP BY ALL
), risks AS (
    SELECT customer_country, duration_days,
        (sum(repurchased + censored) OVER (PARTITION BY customer_country ORDER BY duration_days DESC))::BIGINT
            AS at_risk,
        repurchased, censored
    FROM durations
)
SELECT
    *,
    list_reduce(
        list(1 - repurchased / at_risk ORDER BY duration_days) OVER (PARTITION BY customer_country
            ORDER BY duration_days),
        lambda so_far, factor: so_far * factor) AS survival
FROM risks
