-- A version is an unbroken run of dumps with the same content.
WITH runs AS (
    SELECT extract_date, row_number() OVER by_day AS run, lead(extract_date) OVER by_day AS next_run
    FROM (SELECT DISTINCT extract_date FROM customer_extracts)
    WINDOW by_day AS (ORDER BY extract_date)
), islands AS (
    SELECT *, run - row_number() OVER (PARTITION BY customer_id, email, country ORDER BY run) AS island
    FROM dump_survivors JOIN runs USING (extract_date)
), spans AS (
    SELECT customer_id, email, country, min(extract_date) AS valid_from, last(next_run ORDER BY run) AS valid_to
    FROM islands GROUP BY customer_id, email, country, island
)
SELECT spans.*,
    CASE WHEN later.customer_id IS NOT NULL THEN 'change' WHEN valid_to IS NOT NULL THEN 'absence' END AS closed_by
FROM spans LEFT JOIN dump_survivors AS later ON later.customer_id = spans.customer_id AND later.extract_date = valid_to
