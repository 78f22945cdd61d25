SELECT
    order_line_id, l.customer_id, created_at, status, amount::DOUBLE AS line_revenue_usd,
    valid_from, country AS country_at_purchase, email AS email_at_purchase
FROM valid_lines AS l
ASOF LEFT JOIN customers_snapshot AS v ON l.customer_id = v.customer_id AND l.created_at >= v.valid_from
