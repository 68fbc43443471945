-- The beeswarm plot as a table: each feature's attributions in 100 bins, with the feature's level in each.
WITH $delivered,
profiles AS (
    SELECT model, feature,
           min(shap_value) - if(min(shap_value) = max(shap_value), 0.5, 0) AS lo,
           max(shap_value) + if(min(shap_value) = max(shap_value), 0.5, 0) AS hi,
           quantile_cont(feature_value, 0.05) AS p5,
           quantile_cont(feature_value, 0.95) AS p95,
           if(p5 = p95, min(feature_value), p5) AS a,
           if(p5 = p95, max(feature_value), p95) AS b,
           (row_number() OVER (PARTITION BY model ORDER BY avg(abs(shap_value)) DESC, feature))::INT AS importance_rank
    FROM delivered
    GROUP BY model, feature
),
points AS (
    SELECT *, least(100, 1 + floor(100 * (shap_value - lo) / (hi - lo)))::INT AS bin_no,
              if(feature_value IS NULL OR a = b, NULL, least(1, greatest(0, (feature_value - a) / (b - a)))) AS height
    FROM delivered JOIN profiles USING (model, feature)
)
SELECT model, feature, bin_no, importance_rank, lo + (bin_no - 0.5) * (hi - lo) / 100 AS bin_mid, count(*) AS n,
       avg(height) AS mean_level
FROM points
GROUP BY ALL
