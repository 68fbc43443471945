-- Log every request under the Monday run it was due for, as a recovery drill.
WITH $requests,
$champion,
inputs AS (SELECT DISTINCT *, date_trunc('week', requested_at) + INTERVAL '08:37:44' AS monday FROM requests),
$scored
SELECT request_id, if(requested_at < monday, monday, monday + INTERVAL 7 DAYS) AS prediction_timestamp,
       predicted_fare, run_id AS model_run_id
FROM scored
