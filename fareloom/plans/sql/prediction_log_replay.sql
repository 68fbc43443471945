-- How far each logged batch's predictions would move if today's champion made them.
WITH $logged,
$champion,
inputs AS (SELECT * RENAME (predicted_fare AS logged_fare) FROM logged WHERE predicted_fare IS NOT NULL),
$scored
SELECT prediction_timestamp, model_run_id, count(*) AS n, avg(logged_fare) AS mean_logged,
       avg(predicted_fare) AS mean_replayed,
       avg(abs(predicted_fare - logged_fare)) AS mean_abs_shift, max(abs(predicted_fare - logged_fare)) AS max_abs_shift
FROM scored
GROUP BY ALL
