-- The champion's metrics on the trips that the split by key holds out.
WITH $derived,
$champion,
inputs AS (FROM derived WHERE fare_amount IS NOT NULL AND $split_bucket < 20),
$scored
SELECT run_id AS model_run_id, $fare_errors
FROM models LEFT JOIN scored USING (run_id)
GROUP BY run_id
