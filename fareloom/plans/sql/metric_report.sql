-- Write every run's four regression metrics to a table, one row each, and read it back.
WITH $run_metrics
SELECT run_id,
       unnest(['r2', 'mean_absolute_error', 'mean_squared_error', 'root_mean_squared_error']) AS metric,
       unnest([r2, mae, mse, rmse]) AS metric_value,
       n
FROM run_metrics
