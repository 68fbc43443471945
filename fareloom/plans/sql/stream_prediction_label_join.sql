-- Live residuals from matching the stream of predictions with the stream of finished trips.
WITH $derived,
$logged
SELECT DISTINCT trip_sk, prediction_timestamp, model_run_id, predicted_fare, fare_amount,
       fare_amount - predicted_fare AS residual
FROM logged JOIN derived USING (trip_sk)
WHERE residual IS NOT NULL
  AND prediction_timestamp BETWEEN tpep_pickup_datetime AND tpep_pickup_datetime + INTERVAL 14 DAYS
