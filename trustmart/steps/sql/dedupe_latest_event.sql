SELECT
    order_line_id, order_id, customer_id, product_id, quantity, unit_price::VARCHAR::DOUBLE AS unit_price,
    currency, status, created_at
FROM judged_events WHERE copy_rank = 1
