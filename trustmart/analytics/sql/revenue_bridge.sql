SELECT
    order_month,
    CASE
        WHEN status IN ('cancelled', 'refunded', 'pending') THEN status
        WHEN status IS DISTINCT FROM 'completed' THEN 'other_status'
        WHEN NOT is_orphan_order THEN 'attributed'
        WHEN customer_id IS NULL THEN 'no_customer'
        WHEN raw_customers.customer_id IS NOT NULL THEN 'merged_account'
        ELSE 'unknown_customer'
    END AS bucket,
    count(*) AS order_lines, count(*) - count(amount) AS unpriced_lines, coalesce(sum(amount), 0)::DOUBLE AS amount_usd,
    amount_usd / nullif((sum(sum(amount)) OVER (PARTITION BY order_month))::DOUBLE, 0) AS share
FROM enriched_lines LEFT JOIN raw_customers USING (customer_id)
GROUP BY order_month, bucket
