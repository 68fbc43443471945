-- The feature table scored by each registered model's champion, or by its challenger if that is unusable.
WITH $stored,
models AS (
    SELECT model_name, version, alias_name, run_id
    FROM model_aliases JOIN model_versions USING (model_name, version) SEMI JOIN model_nodes USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY alias_name = 'champion' DESC) = 1
),
inputs AS (FROM stored),
$scored
SELECT model_name, trip_sk, version, predicted_fare, TIMESTAMP '2024-06-03 08:37:44' AS prediction_timestamp,
       'models:/' || model_name || '@' || alias_name AS model_uri, run_id AS model_run_id
FROM scored
