WITH key_values AS (
    SELECT 'stg_orders.order_line_id' AS place, order_line_id AS value FROM stg_orders
    UNION ALL SELECT 'int_order_lines.order_line_id', order_line_id FROM int_order_lines
    UNION ALL SELECT 'stg_customers.customer_id', customer_id FROM stg_customers
    UNION ALL SELECT 'stg_products.product_id', product_id FROM stg_products
    UNION ALL SELECT 'mart_daily_revenue.date_day', date_day::VARCHAR FROM mart_daily_revenue
    UNION ALL SELECT 'mart_customer_lifetime_value.customer_id', customer_id FROM mart_customer_lifetime_value
), key_counts AS (
    SELECT place, value, count(key_values.place) AS n
    FROM unnest(['stg_orders.order_line_id', 'int_order_lines.order_line_id', 'stg_customers.customer_id',
        'stg_products.product_id', 'mart_daily_revenue.date_day', 'mart_customer_lifetime_value.customer_id'])
            AS k(place)
    LEFT JOIN key_values USING (place)
    GROUP BY ALL
), tallies(test_name, failures) AS (
    SELECT place || '.unique', count(value) FILTER (n > 1) FROM key_counts GROUP BY place
    UNION ALL SELECT place || '.not_null', coalesce(max(n) FILTER (value IS NULL), 0) FROM key_counts GROUP BY place
    UNION ALL SELECT 'stg_orders.order_id.not_null', count(*) - count(order_id) FROM stg_orders
    UNION ALL SELECT 'stg_orders.created_at.not_null', count(*) - count(created_at) FROM stg_orders
    UNION ALL SELECT 'int_order_lines.order_id.not_null', count(*) - count(order_id) FROM int_order_lines
    UNION ALL SELECT 'int_order_lines.order_date.not_null', count(*) - count(order_date) FROM int_order_lines
    UNION ALL SELECT 'mart_daily_revenue.revenue_usd.not_null', count(*) - count(revenue_usd) FROM mart_daily_revenue
    UNION ALL SELECT 'mart_customer_lifetime_value.lifetime_revenue_usd.not_null',
        count(*) - count(lifetime_revenue_usd)
        FROM mart_customer_lifetime_value
    UNION ALL SELECT 'stg_orders.' || name || '.relationships', count(column_name)
        FROM unnest(['customer_id', 'product_id']) AS c(name) LEFT JOIN check_relationships ON name = column_name
            GROUP BY name
    UNION ALL SELECT 'stg_orders.' || name || '.accepted_values', count(column_name)
        FROM unnest(['currency', 'status']) AS c(name) LEFT JOIN check_accepted_values ON name = column_name
            GROUP BY name
    UNION ALL SELECT 'no_future_orders', count(*) FROM check_no_future_orders
    UNION ALL SELECT 'no_negative_revenue', (SELECT count(*) FROM mart_daily_revenue WHERE revenue_usd < 0)
        + (SELECT count(*) FROM mart_customer_lifetime_value WHERE lifetime_revenue_usd < 0)
    UNION ALL SELECT 'revenue_reconciles', count(*)
        WHERE (SELECT sum(revenue_usd::DECIMAL(28, 2)) FROM mart_daily_revenue) <> (SELECT sum(amount) FROM sales)
)
SELECT *, CASE WHEN failures = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM tallies
