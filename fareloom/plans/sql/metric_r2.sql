-- Each run's coefficient of determination.
WITH $run_metrics
SELECT run_id, n, r2 FROM run_metrics
