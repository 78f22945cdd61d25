SELECT * FROM int_order_lines
