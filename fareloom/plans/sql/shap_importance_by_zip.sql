-- Each model's features ranked separately for every pickup ZIP code.
WITH $delivered,
cohorts AS (SELECT model, instance_id, feature_value AS pickup_zip FROM delivered WHERE feature = 'pickup_zip')
SELECT model, pickup_zip, feature, count(*) AS n, avg(shap_value) AS mean_shap, avg(abs(shap_value)) AS mean_abs_shap,
       (row_number() OVER (PARTITION BY model, pickup_zip ORDER BY mean_abs_shap DESC, feature))::INT AS importance_rank
FROM delivered LEFT JOIN cohorts USING (model, instance_id)
GROUP BY model, pickup_zip, feature
