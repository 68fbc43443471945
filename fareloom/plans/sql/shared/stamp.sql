TIMESTAMP '2024-06-03 08:37:44' AS prediction_timestamp, 'models:/fare_main@champion' AS model_uri,
       run_id AS model_run_id
