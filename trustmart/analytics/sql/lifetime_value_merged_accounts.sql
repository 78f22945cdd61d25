WITH mapped AS (
    SELECT a.customer_id AS account_id, coalesce(s.customer_id, a.customer_id) AS survivor_id, a.email,
        count(*) OVER (PARTITION BY survivor_id) AS accounts
    FROM dump_accounts AS a LEFT JOIN stg_customers AS s ON a.email = s.email
    WHERE a.extract_date IS NULL
)
SELECT
    survivor_id AS customer_id, email, accounts, min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    count(DISTINCT order_id) AS total_orders, sum(amount)::DOUBLE AS lifetime_revenue_usd,
    coalesce(sum(amount) FILTER (account_id <> survivor_id), 0)::DOUBLE AS recovered_revenue_usd
FROM sales JOIN mapped ON account_id = sales.customer_id
GROUP BY survivor_id, email, accounts
