SELECT
    customer_id, lifetime_revenue_usd, row_number() OVER richest_first AS position,
    (sum(exact) OVER richest_first)::DOUBLE AS cumulative_revenue_usd,
    cumulative_revenue_usd / (sum(exact) OVER ())::DOUBLE AS revenue_share,
    row_number() OVER richest_first / count(*) OVER () AS customer_share
FROM (SELECT *, lifetime_revenue_usd::DECIMAL(28, 2) AS exact FROM mart_customer_lifetime_value)
WHERE exact > 0
WINDOW richest_first AS (ORDER BY exact DESC, customer_id)
