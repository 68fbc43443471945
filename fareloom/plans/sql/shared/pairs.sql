pairs AS (SELECT *, actual - predicted AS residual FROM eval_pairs WHERE isfinite(actual) AND isfinite(predicted))
