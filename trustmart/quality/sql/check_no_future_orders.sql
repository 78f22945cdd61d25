SELECT order_line_id, order_date FROM valid_lines WHERE order_date > DATE '2025-09-01'
