-- Each account of each CRM dump, cleaned; the current dump has no extract date.
SELECT DISTINCT
    customer_id,
    trim(first_name, ' ') AS first_name,
    trim(last_name, ' ') AS last_name,
    lower(nullif(trim(email, ' '), '')) AS email,
    CASE WHEN trim(country, ' ') <> '' THEN trim(country, ' ') ELSE 'Unknown' END AS country,
    CASE WHEN regexp_full_match(signup_date, ' *\d{4}-\d\d?-\d\d? *')
        THEN try_strptime(signup_date, '%Y-%m-%d')::DATE END AS signup_date,
    CASE WHEN regexp_full_match(updated_at, ' *\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d? *')
        THEN try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') END AS updated_at,
    extract_date
FROM (SELECT * FROM customer_extracts UNION ALL BY NAME SELECT * FROM raw_customers)
