SELECT order_line_id, created_text, created_at FROM order_events
