-- The errors of champion and challenger after each of their trees, to see how many are worth keeping.
WITH $derived,
$champion_and_challenger,
inputs AS (FROM derived WHERE fare_amount IS NOT NULL),
$scored,
staged AS (
    SELECT run_id, tree_id, fare_amount - sum(step) OVER (PARTITION BY run_id, row_id ORDER BY tree_id) AS miss
    FROM walks JOIN numbered USING (row_id)
)
SELECT alias_name, tree_id + 1 AS n_trees, count(miss) AS n, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM models JOIN (FROM nodes WHERE node_id = 0) USING (run_id) LEFT JOIN staged USING (run_id, tree_id)
GROUP BY ALL
