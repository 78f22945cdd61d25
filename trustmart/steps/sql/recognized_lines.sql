SELECT order_line_id, order_id, customer_id, order_date, amount::DOUBLE AS line_revenue_usd
FROM sales WHERE NOT is_orphan_order
