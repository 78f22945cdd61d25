SELECT 'staging__stg_orders' AS view_name, count(*) AS row_count FROM stg_orders
UNION ALL SELECT 'staging__stg_customers', count(*) FROM stg_customers
UNION ALL SELECT 'staging__stg_products', count(*) FROM stg_products
UNION ALL SELECT 'intermediate__int_order_lines', count(*) FROM int_order_lines
