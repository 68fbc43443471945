-- Every run's regression metrics, kept up to date from the stream of evaluation pairs.
WITH $run_metrics
SELECT * FROM run_metrics
