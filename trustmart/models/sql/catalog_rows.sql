-- The rows of the current catalog, which have no sync time, and of all syncs, with their cleaned values.
SELECT
    *,
    nullif(trim(sku, ' '), '') AS clean_sku,
    trim(product_name, ' ') AS clean_name,
    CASE WHEN trim(category, ' ') <> '' THEN trim(category, ' ') ELSE 'Uncategorized' END AS clean_category,
    replace(replace(unit_price_raw, '$', ''), ',', '') AS digits,
    CASE WHEN regexp_full_match(digits, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
        THEN try_cast(digits AS DECIMAL(25, 9)) END AS price
FROM (SELECT * FROM catalog_syncs UNION ALL BY NAME SELECT * FROM raw_products)
