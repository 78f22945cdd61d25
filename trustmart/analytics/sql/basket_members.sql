-- The distinct products among each order's completed lines.
SELECT DISTINCT order_id, product_id FROM valid_lines WHERE status = 'completed' AND product_id IS NOT NULL
