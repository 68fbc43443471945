-- Every loadable model version's errors on all labelled trips.
WITH $derived,
models AS (SELECT run_id, count(DISTINCT tree_id)::INT AS n_trees FROM model_nodes GROUP BY run_id),
inputs AS (FROM derived WHERE fare_amount IS NOT NULL),
$scored,
errors AS (
    SELECT run_id, n_trees, $fare_errors FROM models LEFT JOIN scored USING (run_id, n_trees) GROUP BY run_id, n_trees
)
SELECT model_name, version, n_trees, n, r2, mae, rmse FROM model_versions JOIN errors USING (run_id)
