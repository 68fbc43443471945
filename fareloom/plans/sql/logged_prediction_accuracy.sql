-- Each logged batch's errors against the fares that were really charged.
WITH $derived,
$logged,
matched AS (
    SELECT *, fare - predicted_fare AS residual
    FROM logged LEFT JOIN (SELECT trip_sk, avg(fare_amount) AS fare FROM derived GROUP BY ALL) USING (trip_sk)
)
SELECT prediction_timestamp, model_run_id, count(*) AS n_logged, count(residual) AS n_matched,
       avg(abs(residual)) AS mae, sqrt(avg(residual * residual)) AS rmse, avg(residual) AS mean_residual
FROM matched
GROUP BY ALL
