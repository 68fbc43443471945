-- One run by a surcharge around the champion, registered as the next version, and a week later one by the challenger.
WITH $stored,
$champion_and_challenger,
inputs AS (FROM stored),
$scored
SELECT TIMESTAMP '2024-06-03 08:37:44' AS prediction_timestamp, trip_sk,
       greatest(1.06 * predicted_fare, 5) AS predicted_fare,
       (SELECT (max(version::BIGINT) + 1)::VARCHAR FROM model_versions WHERE model_name = 'fare_main') AS version,
       'models:/fare_main@champion' AS model_uri, 'custom-1' AS model_run_id
FROM scored WHERE alias_name = 'champion'
UNION ALL
SELECT TIMESTAMP '2024-06-10 08:37:44', trip_sk, predicted_fare,
       (SELECT version FROM model_aliases WHERE model_name = 'fare_main' AND alias_name = 'challenger'),
       'models:/fare_main@challenger', run_id
FROM scored WHERE alias_name = 'challenger'
