SELECT order_line_id, order_id, customer_id, product_id FROM order_events
