-- A new log holding the champion's prediction for each streamed request exactly once.
WITH $requests,
$champion,
inputs AS (SELECT DISTINCT * FROM narrow_requests),
$scored
SELECT request_id, requested_at, predicted_fare, 'models:/fare_main@champion' AS model_uri, run_id AS model_run_id
FROM scored
