SELECT
    order_month, currency, count(*) AS order_lines,
    count(*) FILTER (currency <> 'USD' AND rate_date < order_date) AS carried_lines,
    count(*) - count(market) AS unrated_lines,
    sum(amount)::DOUBLE AS static_revenue_usd, sum(market)::DOUBLE AS market_revenue_usd,
    sum(market - amount)::DOUBLE AS variance_usd
FROM (
    SELECT *, round(quantity * unit_price * CASE WHEN currency = 'USD' THEN 1.0 ELSE rate END, 2) AS market
    FROM sales ASOF LEFT JOIN final_rates ON currency = code AND order_date >= rate_date
)
GROUP BY order_month, currency
