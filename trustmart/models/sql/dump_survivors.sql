-- The accounts that survive on their email within their dump.
SELECT * FROM dump_accounts
QUALIFY email IS NULL OR row_number() OVER (PARTITION BY extract_date, email ORDER BY signup_date, customer_id) = 1
