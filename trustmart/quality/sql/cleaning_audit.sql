WITH counted(table_name, outcome, row_count) AS (
    SELECT 'raw_orders', outcome, count(copy_rank)
    FROM unnest(['duplicate', 'missing_order_id', 'bad_timestamp', 'bad_quantity', 'bad_price', 'kept']) AS o(outcome)
    LEFT JOIN judged_events ON outcome = CASE WHEN copy_rank > 1 THEN 'duplicate' ELSE coalesce(defect, 'kept') END
    GROUP BY outcome
    UNION ALL SELECT 'raw_customers', 'duplicate_email', duplicate_emails FROM defect_profile
    UNION ALL SELECT 'raw_customers', 'kept', count(*) FROM stg_customers
    UNION ALL SELECT 'raw_products', 'missing_product_id', count(*) - count(product_id) FROM raw_products
    UNION ALL SELECT 'raw_products', 'duplicate', duplicate_products FROM defect_profile
    UNION ALL SELECT 'raw_products', 'kept', count(*) FROM stg_products
)
SELECT *, row_count / nullif(sum(row_count) OVER (PARTITION BY table_name), 0) AS share FROM counted
