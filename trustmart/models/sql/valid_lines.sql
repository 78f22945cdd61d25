-- The winning copy of each line, if it is valid.
SELECT * FROM judged_events WHERE copy_rank = 1 AND defect IS NULL
