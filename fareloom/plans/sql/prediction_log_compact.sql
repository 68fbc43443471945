-- Rewrite the log by date without the copies left by retried appends, and report what changed.
WITH $logged,
compacted AS (
    SELECT DISTINCT * FROM logged WHERE trip_sk IS NOT NULL UNION ALL SELECT * FROM logged WHERE trip_sk IS NULL
)
SELECT *
FROM (SELECT prediction_timestamp::DATE AS prediction_date, model_uri, count(*) AS n_before FROM logged GROUP BY ALL)
JOIN (
    SELECT prediction_timestamp::DATE AS prediction_date, model_uri, count(*) AS n_after,
           count(DISTINCT trip_sk) AS n_trips, avg(predicted_fare) AS mean_predicted_fare
    FROM compacted
    GROUP BY ALL
) USING (prediction_date, model_uri)
