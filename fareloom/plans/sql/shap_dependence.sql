-- Attribution against feature value, for every model and feature.
WITH $delivered
SELECT model, feature, feature_value, count(*) AS n, avg(shap_value) AS mean_shap, min(shap_value) AS min_shap,
       max(shap_value) AS max_shap
FROM delivered
GROUP BY ALL
