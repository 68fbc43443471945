-- Each run's mean squared error and its root.
WITH $run_metrics
SELECT run_id, n, mse, rmse FROM run_metrics
