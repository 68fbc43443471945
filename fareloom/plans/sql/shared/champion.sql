models AS (
    SELECT alias_name, run_id
    FROM model_aliases JOIN model_versions USING (model_name, version)
    WHERE model_name = 'fare_main' AND alias_name = 'champion'
)
