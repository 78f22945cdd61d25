SELECT
    currency, rate_date AS last_rate_date, min(order_date) AS first_sale, max(order_date) AS last_sale,
    count(*) AS order_lines, sum(round(quantity * unit_price, 2))::DOUBLE AS amount_in_currency,
    sum(round(quantity * unit_price * rate, 2))::DOUBLE AS usd_at_last_rate
FROM sales ASOF LEFT JOIN final_rates ON currency = code AND order_date >= rate_date
WHERE currency <> 'USD' AND rate_date IS DISTINCT FROM order_date
    AND (currency IN ('EUR', 'GBP') OR currency IN (SELECT code FROM final_rates))
GROUP BY currency, rate_date
