SELECT
    cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS months_since,
    count(*) AS cohort_size, count(spent) AS active_buyers, count(spent) / count(*) AS retention,
    coalesce(sum(spent), 0)::DOUBLE AS revenue_usd,
    (sum(sum(spent)) OVER (PARTITION BY cohort_month ORDER BY order_month))::DOUBLE / count(*) AS cumulative_value_usd
FROM buyer_calendar
GROUP BY cohort_month, order_month
