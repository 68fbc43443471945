-- Each model's features ranked by mean absolute attribution.
SELECT model, feature, count(*) AS n, avg(abs(shap_value)) AS mean_abs_shap,
       (row_number() OVER (PARTITION BY model ORDER BY mean_abs_shap DESC, feature))::INT AS importance_rank
FROM attributions
GROUP BY model, feature
