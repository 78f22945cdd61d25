WITH header_fields AS (
    SELECT file_name, len(fields) AS width, unnest(fields) AS column_name, generate_subscripts(fields, 1) AS place
    FROM split_lines WHERE line_no = 1
), cells AS (
    SELECT h.*, nullif(trim(r.fields[place], ' '), '') AS v
    FROM header_fields AS h
    LEFT JOIN split_lines AS r ON r.file_name = h.file_name AND r.line_no > 1 AND len(r.fields) = width
)
SELECT
    file_name, place::INTEGER AS position, column_name, count(v) AS value_count,
    CASE
        WHEN count(v) = 0 OR column_name = 'unit_price_raw' THEN 'string'
        WHEN bool_and(regexp_full_match(v, '-?\d{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(v, '-?\d+(\.\d+)?')) THEN 'double'
        WHEN count(try_strptime(v, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])) < count(v) OR bool_or(v LIKE '0000%')
            THEN 'string'
        WHEN bool_and(regexp_full_match(v, '\d{4}-\d\d-\d\d')) THEN 'date'
        WHEN bool_and(regexp_full_match(v, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type
FROM cells
GROUP BY file_name, place, column_name
