WITH steps AS (
    SELECT *, lag(country) OVER (PARTITION BY customer_id ORDER BY valid_from) AS from_country FROM customers_snapshot
), stays AS (
    SELECT *, valid_from::DATE - (lag(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from))::DATE AS stay
    FROM steps WHERE from_country IS NULL OR from_country <> country
)
SELECT
    date_trunc('month', valid_from)::DATE AS move_month, from_country, country AS to_country,
    count(*) AS moves, count(DISTINCT customer_id) AS customers, sum(stay) / count(*) AS avg_stay_days
FROM stays WHERE from_country IS NOT NULL
GROUP BY ALL
