-- Each run's mean absolute error.
WITH $run_metrics
SELECT run_id, n, mae FROM run_metrics
