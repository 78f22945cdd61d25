SELECT order_line_id, quantity, unit_price::VARCHAR::DOUBLE AS unit_price FROM order_events
