SELECT 'currency' AS column_name, currency AS value, count(*) AS row_count
FROM valid_lines WHERE currency NOT IN ('USD', 'EUR', 'GBP') GROUP BY currency
UNION ALL
SELECT 'status', status, count(*)
FROM valid_lines WHERE status NOT IN ('completed', 'cancelled', 'refunded', 'pending') GROUP BY status
