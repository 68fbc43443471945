spans AS (
    SELECT run_id,
           min(predicted) - if(min(predicted) = max(predicted), 0.5, 0) AS x_lo,
           max(predicted) + if(min(predicted) = max(predicted), 0.5, 0) AS x_hi,
           min(residual) - if(min(residual) = max(residual), 0.5, 0) AS y_lo,
           max(residual) + if(min(residual) = max(residual), 0.5, 0) AS y_hi
    FROM pairs
    GROUP BY run_id
),
binned_pairs AS (
    SELECT *, least(50, 1 + floor(50 * (predicted - x_lo) / (x_hi - x_lo)))::INT AS predicted_bin,
              least(50, 1 + floor(50 * (residual - y_lo) / (y_hi - y_lo)))::INT AS residual_bin
    FROM pairs JOIN spans USING (run_id)
),
histogram AS (
    SELECT run_id, bin_no, y_lo + (bin_no - 1) * (y_hi - y_lo) / 50 AS bin_low,
           y_lo + bin_no * (y_hi - y_lo) / 50 AS bin_high,
           coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(1, 51))::INT AS bin_no FROM spans)
    LEFT JOIN (
        SELECT run_id, residual_bin AS bin_no, count(*) AS n FROM binned_pairs GROUP BY ALL
    ) USING (run_id, bin_no)
)
