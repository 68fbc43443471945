most_recent AS (
    SELECT trip_sk, prediction_timestamp, predicted_fare, model_run_id,
           min(prediction_timestamp) OVER (PARTITION BY trip_sk) AS first_predicted_at
    FROM prediction_log
    WHERE trip_sk IS NOT NULL AND isfinite(predicted_fare)
    QUALIFY row_number() OVER (
        PARTITION BY trip_sk ORDER BY prediction_timestamp DESC, predicted_fare DESC, model_run_id DESC NULLS LAST
    ) = 1
)
