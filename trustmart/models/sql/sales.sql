-- The lines that count as revenue.
SELECT * FROM enriched_lines WHERE status = 'completed'
