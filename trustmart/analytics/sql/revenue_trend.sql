WITH calendar AS (
    SELECT unnest(generate_series(min(date_day), max(date_day), INTERVAL 1 DAY))::DATE AS date_day
        FROM mart_daily_revenue
), series AS (
    SELECT date_day, orders IS NOT NULL AS has_orders, coalesce(revenue_usd, 0)::DECIMAL(28, 2) AS earned,
        lag(earned, 364) OVER (ORDER BY date_day) AS earned_before
    FROM calendar LEFT JOIN mart_daily_revenue USING (date_day)
)
SELECT
    date_day, has_orders, earned::DOUBLE AS revenue_usd,
    (sum(earned) OVER (ORDER BY date_day ROWS 6 PRECEDING))::DOUBLE AS revenue_7d_usd,
    (sum(earned) OVER (ORDER BY date_day ROWS 27 PRECEDING))::DOUBLE AS revenue_28d_usd,
    (sum(earned) OVER (PARTITION BY date_trunc('month', date_day) ORDER BY date_day))::DOUBLE AS month_to_date_usd,
    earned_before::DOUBLE AS year_earlier_usd,
    (earned - earned_before)::DOUBLE / nullif(earned_before::DOUBLE, 0) AS growth
FROM series
