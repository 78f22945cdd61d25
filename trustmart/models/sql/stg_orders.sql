SELECT
    order_line_id, order_id, customer_id, product_id, quantity,
    unit_price::VARCHAR::DOUBLE AS unit_price, price_usd::VARCHAR::DOUBLE AS unit_price_usd,
    currency, status, created_at
FROM valid_lines
