-- Every month of every buyer since their first purchase; the amount is null in a month without one.
SELECT customer_id, cohort_month, order_month, spent
FROM (
    SELECT customer_id, cohort_month,
        unnest(generate_series(cohort_month, DATE '2025-08-01', INTERVAL 1 MONTH))::DATE AS order_month
    FROM buyer_months AS m WHERE m.order_month = cohort_month
)
LEFT JOIN buyer_months USING (customer_id, cohort_month, order_month)
