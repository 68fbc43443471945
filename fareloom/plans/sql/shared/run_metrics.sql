run_metrics AS (
    SELECT run_id,
           count(r) AS n,
           count(*) - count(r) AS n_skipped,
           CASE WHEN count(r) < 2 THEN NULL
                WHEN min(y) = max(y) THEN (max(abs(r)) = 0)::INT
                ELSE 1 - avg(r * r) / var_pop(y) END AS r2,
           avg(abs(r)) AS mae,
           avg(r * r) AS mse,
           sqrt(avg(r * r)) AS rmse
    FROM (
        SELECT run_id, if(isfinite(actual) AND isfinite(predicted), actual, NULL) AS y, y - predicted AS r
        FROM eval_pairs
    )
    GROUP BY run_id
)
