SELECT * EXCLUDE (scd_id) FROM customers_snapshot
WHERE valid_from <= TIMESTAMP '2025-01-01' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-01-01')
