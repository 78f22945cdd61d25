SELECT order_line_id, currency, unit_price::VARCHAR::DOUBLE AS unit_price, price_usd::VARCHAR::DOUBLE AS unit_price_usd
FROM judged_events
