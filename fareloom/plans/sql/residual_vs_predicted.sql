-- Each run's residuals against its predictions, as counts on a 50 by 50 grid.
WITH $pairs,
$binned_pairs
SELECT run_id, predicted_bin, residual_bin, x_lo + (predicted_bin - 0.5) * (x_hi - x_lo) / 50 AS predicted_mid,
       y_lo + (residual_bin - 0.5) * (y_hi - y_lo) / 50 AS residual_mid, count(*) AS n
FROM binned_pairs
GROUP BY ALL
