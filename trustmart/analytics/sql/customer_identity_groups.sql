WITH RECURSIVE held AS (
    SELECT DISTINCT customer_id, email FROM dump_accounts
), spokes AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY email) AS hub FROM held WHERE email IS NOT NULL
), links(a, b) AS (
    SELECT customer_id, hub FROM spokes UNION SELECT hub, customer_id FROM spokes
), reached(customer_id, origin) AS (
    SELECT DISTINCT customer_id, customer_id FROM held ANTI JOIN links ON a = customer_id AND b < a
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b
), labelled AS (
    SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id
), sizes AS (
    SELECT group_id, count(DISTINCT customer_id) AS accounts, count(DISTINCT email) AS emails
    FROM labelled JOIN held USING (customer_id) GROUP BY group_id
)
SELECT customer_id, group_id, accounts, emails FROM labelled JOIN sizes USING (group_id)
