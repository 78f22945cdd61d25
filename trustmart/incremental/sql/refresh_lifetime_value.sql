WITH old_mart AS (
    SELECT
        customer_id, email, country, signup_date,
        min(order_date) AS first_order_date, max(order_date) AS last_order_date,
        count(DISTINCT order_id) AS total_orders, sum(amount)::DOUBLE AS lifetime_revenue_usd,
        (((200 * sum(amount))::HUGEINT + total_orders) // (2 * total_orders)) / 100 AS avg_order_value_usd,
        DATE '2025-09-01' - last_order_date AS days_since_last_order
    FROM sales_by_month_end JOIN dump_survivors AS dump USING (customer_id)
    WHERE known_month = DATE '2025-06-01' AND dump.extract_date = DATE '2025-06-30'
    GROUP BY customer_id, email, country, signup_date
), same AS (
    SELECT * FROM old_mart INTERSECT SELECT * FROM mart_customer_lifetime_value
)
SELECT
    *,
    CASE
        WHEN customer_id IN (SELECT customer_id FROM same) THEN 'unchanged'
        WHEN customer_id IN (SELECT customer_id FROM old_mart) THEN 'updated'
        ELSE 'inserted'
    END AS change
FROM mart_customer_lifetime_value
UNION ALL
SELECT *, 'deleted' FROM old_mart ANTI JOIN mart_customer_lifetime_value USING (customer_id)
