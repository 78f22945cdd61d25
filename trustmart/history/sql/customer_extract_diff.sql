WITH dated AS (
    SELECT * REPLACE (coalesce(extract_date, DATE '2025-08-31') AS extract_date)
    FROM dump_accounts AS d WHERE d.extract_date IS NULL OR d.extract_date < DATE '2025-08-31'
), steps AS (
    SELECT extract_date, lead(extract_date) OVER (ORDER BY extract_date) AS next_dump
    FROM (SELECT extract_date FROM dated UNION SELECT DATE '2025-08-31')
), earlier AS (
    SELECT dated.* REPLACE (next_dump AS extract_date) FROM dated JOIN steps USING (extract_date)
), compared AS (
    SELECT
        extract_date, customer_id,
        CASE WHEN a.customer_id IS NULL THEN 'added' WHEN b.customer_id IS NULL THEN 'removed' ELSE 'changed' END
            AS change,
        CASE WHEN change = 'changed' THEN concat_ws(',',
            CASE WHEN a.first_name IS DISTINCT FROM b.first_name THEN 'first_name' END,
            CASE WHEN a.last_name IS DISTINCT FROM b.last_name THEN 'last_name' END,
            CASE WHEN a.email IS DISTINCT FROM b.email THEN 'email' END,
            CASE WHEN a.country IS DISTINCT FROM b.country THEN 'country' END,
            CASE WHEN a.signup_date IS DISTINCT FROM b.signup_date THEN 'signup_date' END) END AS changed_columns,
        CASE WHEN change = 'changed' THEN (b.updated_at > a.updated_at) IS NOT TRUE END AS is_silent
    FROM earlier AS a FULL JOIN dated AS b USING (extract_date, customer_id)
)
SELECT * FROM compared
WHERE extract_date IN (SELECT next_dump FROM steps) AND changed_columns IS DISTINCT FROM ''
