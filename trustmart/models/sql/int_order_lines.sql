SELECT
    order_line_id, order_id, order_date, customer_id, product_id, quantity,
    price_usd::VARCHAR::DOUBLE AS unit_price_usd, currency, status, amount::DOUBLE AS line_revenue_usd,
    customer_country, product_category, product_name, is_orphan_order
FROM enriched_lines
