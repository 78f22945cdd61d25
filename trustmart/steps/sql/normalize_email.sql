SELECT customer_id, email FROM dump_accounts WHERE extract_date IS NULL
