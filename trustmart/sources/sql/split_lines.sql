-- Each distinct non-empty delivered line with its fields, which are null if it is badly quoted.
SELECT
    file_name, line_no, feed,
    CASE WHEN regexp_full_match(content || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
        regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    ) END AS fields
FROM (
    SELECT DISTINCT file_name, line_no, feed, regexp_replace(line_text, '^\x{FEFF}|\r$', '', 'g') AS content
    FROM extract_lines
)
WHERE content <> ''
