SELECT check_name, 1::BIGINT AS runs, (status = 'FAIL')::BIGINT AS failed_runs, metric_value AS latest_value
FROM health_verdicts
