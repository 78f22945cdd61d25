-- Every raw order row, cleaned and typed.
SELECT
    order_line_id,
    nullif(trim(order_id, ' '), '') AS order_id,
    nullif(trim(customer_id, ' '), '') AS customer_id,
    nullif(trim(product_id, ' '), '') AS product_id,
    CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]+ *') THEN try_cast(quantity AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(unit_price, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
        THEN try_cast(unit_price AS DECIMAL(25, 9)) END AS unit_price,
    upper(trim(currency, ' ')) AS currency,
    lower(trim(status, ' ')) AS status,
    CASE WHEN regexp_full_match(created_at,
        ' *(\d{4}-\d\d?-\d\d?( \d\d?:\d\d?:\d\d?)?|\d\d?/\d\d?/\d{4} \d\d?:\d\d?) *')
            AND NOT contains(created_at, '0000')
        THEN try_strptime(trim(created_at, ' '), ['%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M', '%Y-%m-%d']) END AS created_at,
    extract_date,
    raw_orders.created_at AS created_text
FROM raw_orders
