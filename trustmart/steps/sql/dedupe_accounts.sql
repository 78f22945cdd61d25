SELECT extract_date, customer_id, email, signup_date FROM dump_survivors WHERE extract_date IS NOT NULL
