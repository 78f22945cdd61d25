SELECT order_line_id, order_date, amount::DOUBLE AS line_revenue_usd FROM valid_lines
