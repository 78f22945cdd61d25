SELECT
    order_month,
    CASE
        WHEN order_month = cohort_month THEN 'new'
        WHEN spent IS NULL THEN 'lapsed'
        WHEN spent_before IS NULL THEN 'returned'
        ELSE 'retained'
    END AS state,
    count(*) AS customers, coalesce(sum(spent), 0)::DOUBLE AS revenue_usd,
    coalesce(sum(spent_before), 0)::DOUBLE AS previous_revenue_usd
FROM (SELECT *, lag(spent) OVER (PARTITION BY customer_id ORDER BY order_month) AS spent_before FROM buyer_calendar)
WHERE coalesce(spent, spent_before) IS NOT NULL
GROUP BY ALL
