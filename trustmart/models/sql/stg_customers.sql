SELECT * EXCLUDE (extract_date) FROM dump_survivors WHERE extract_date IS NULL
