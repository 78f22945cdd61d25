WITH linked AS (
    SELECT r.*, p.order_line_id AS purchase_line_id, p.order_date AS purchased_on, p.quantity AS purchased
    FROM (SELECT * FROM valid_lines WHERE status = 'refunded') AS r
    LEFT JOIN (SELECT * FROM valid_lines WHERE status = 'completed' AND order_line_id IS NOT NULL) AS p
        ON p.order_id = r.order_id AND p.product_id = r.product_id AND p.created_at <= r.created_at
    QUALIFY row_number() OVER (PARTITION BY r.order_line_id ORDER BY p.created_at DESC, p.order_line_id) = 1
)
SELECT
    order_line_id AS refund_line_id, order_id, product_id, amount::DOUBLE AS refund_usd, purchase_line_id,
    order_date - purchased_on AS days_to_refund,
    sum(quantity) OVER (PARTITION BY purchase_line_id) > purchased AS over_refunded
FROM linked
