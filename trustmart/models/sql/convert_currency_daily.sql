SELECT
    order_line_id, order_date, currency, unit_price::VARCHAR::DOUBLE AS unit_price, applied::DOUBLE AS usd_rate,
    (rated.unit_price * applied)::VARCHAR::DOUBLE AS unit_price_usd,
    round(quantity * rated.unit_price * applied, 2)::DOUBLE AS line_revenue_usd
FROM (
    SELECT *, CASE WHEN currency = 'USD' THEN 1.0 ELSE rate END AS applied
    FROM valid_lines LEFT JOIN final_rates ON code = currency AND rate_date = order_date
) AS rated
