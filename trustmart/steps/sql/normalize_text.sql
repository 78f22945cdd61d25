SELECT order_line_id, currency, status FROM order_events
