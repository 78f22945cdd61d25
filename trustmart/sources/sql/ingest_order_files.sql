WITH cells AS (
    SELECT
        r.file_name, r.line_no,
        list_transform(
            ['order_line_id', 'order_id', 'customer_id', 'product_id', 'quantity', 'unit_price', 'currency', 'status',
             'created_at'],
            lambda name: list_position(h.fields, name)) AS places,
        list_transform(places, lambda place: r.fields[place]) AS cell,
        len(r.fields) = len(h.fields) AS is_sound
    FROM split_lines AS r LEFT JOIN split_lines AS h ON h.file_name = r.file_name AND h.line_no = 1 AND h.feed = r.feed
    WHERE r.feed = 'orders' AND r.line_no > 1
), judged AS (
    SELECT
        file_name, line_no,
        CASE
            WHEN list_count(places) < 9 THEN 'bad_header'
            WHEN is_sound IS NOT TRUE THEN 'bad_record'
            WHEN NOT regexp_full_match(cell[5], ' *([+-]?[0-9]+)? *')
                OR (trim(cell[5], ' ') <> '' AND try_cast(cell[5] AS INTEGER) IS NULL)
                OR NOT regexp_full_match(cell[6], ' *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+))? *') THEN 'bad_number'
            ELSE 'loaded'
        END AS outcome,
        CASE WHEN outcome = 'loaded' THEN cell END AS v
    FROM cells
)
SELECT
    file_name, line_no, outcome, v[1] AS order_line_id, v[2] AS order_id, v[3] AS customer_id, v[4] AS product_id,
    try_cast(v[5] AS INTEGER) AS quantity, try_cast(v[6] AS DOUBLE) AS unit_price,
    v[7] AS currency, v[8] AS status, v[9] AS created_at
FROM judged
