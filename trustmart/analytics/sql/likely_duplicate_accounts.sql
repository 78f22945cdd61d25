-- DuckDB's levenshtein counts bytes, so it only narrows the pairs; the test is then by code point.
WITH named AS (
    SELECT *, lower(first_name) AS given, lower(last_name) AS family
    FROM stg_customers WHERE first_name <> '' AND last_name <> ''
), rivals AS (
    SELECT a.customer_id AS seeker, b.*, a.family AS x, b.family AS y
    FROM named AS a JOIN named AS b ON a.country = b.country AND a.given = b.given WHERE a.email IS NULL
    UNION ALL
    SELECT a.customer_id, b.*, a.given, b.given
    FROM named AS a JOIN named AS b ON a.country = b.country AND a.family = b.family AND a.given <> b.given
    WHERE a.email IS NULL
), near AS (
    SELECT *, (x <> y)::INTEGER AS distance
    FROM rivals
    WHERE seeker <> customer_id AND CASE WHEN x = y THEN true WHEN levenshtein(x, y) <= 4
        THEN list_bool_or(list_transform(
        range(1, greatest(length(x), length(y)) + 1),
        lambda i: left(x, i - 1) = left(y, i - 1) AND (
            substr(x, i + 1) IN (substr(y, i + 1), substr(y, i)) OR substr(x, i) = substr(y, i + 1)))) END
)
SELECT
    seeker AS customer_id, count(*) OVER (PARTITION BY seeker) AS candidates,
    near.customer_id AS match_customer_id, distance, email AS match_email
FROM near
QUALIFY row_number() OVER (PARTITION BY seeker ORDER BY distance, signup_date, near.customer_id) = 1
