-- Each trip's logged prediction by the highest model version, even if an older one scored it later.
WITH $logged,
run_versions AS (
    SELECT run_id AS model_run_id, max(version::INT) AS model_version FROM model_versions
    WHERE model_name = 'fare_main' GROUP BY ALL
)
SELECT trip_sk, model_version, prediction_timestamp, predicted_fare, count(*) OVER (PARTITION BY trip_sk) AS n_logged
FROM logged LEFT JOIN run_versions USING (model_run_id)
WHERE trip_sk IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trip_sk ORDER BY model_version DESC NULLS LAST, prediction_timestamp DESC,
             predicted_fare DESC NULLS LAST
) = 1
