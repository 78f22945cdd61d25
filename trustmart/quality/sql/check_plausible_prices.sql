SELECT
    order_line_id, order_date, product_id, currency, price_usd::VARCHAR::DOUBLE AS unit_price_usd,
    p.unit_price_usd AS list_price_usd, price_usd::VARCHAR::DOUBLE / nullif(list_price_usd, 0) AS price_ratio,
    (amount - round(quantity * list_price_usd::DECIMAL(25, 9), 2))::DOUBLE AS excess_usd,
    CASE
        WHEN price_ratio = 0 THEN 'free_line'
        WHEN price_ratio < 0 THEN 'unexplained'
        WHEN abs(log10(price_ratio) - round(log10(price_ratio))) <= 0.15 THEN 'misplaced_point'
        ELSE 'unexplained'
    END AS finding
FROM sales JOIN stg_products AS p USING (product_id)
WHERE price_ratio < 1 / 5 OR price_ratio > 5
