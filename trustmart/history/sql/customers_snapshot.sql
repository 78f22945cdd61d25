-- An appearance opens a version unless an earlier dump already had the account at that time or later.
WITH opened AS (
    SELECT * EXCLUDE (extract_date) FROM dump_survivors AS now
    WHERE updated_at IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM dump_survivors AS past
        WHERE past.customer_id = now.customer_id AND past.updated_at >= now.updated_at
            AND past.extract_date < coalesce(now.extract_date, 'infinity'::DATE))
)
SELECT
    *, md5(customer_id || '|' || updated_at::VARCHAR) AS scd_id, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to
FROM opened
