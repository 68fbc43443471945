-- How much each two models disagree about each feature on the same instances.
SELECT a.model AS model_a, b.model AS model_b, feature, count(*) AS n, avg(abs(a.shap_value)) AS mean_abs_a,
       avg(abs(b.shap_value)) AS mean_abs_b, avg(abs(a.shap_value - b.shap_value)) AS mean_abs_gap,
       count(*) FILTER (least(a.shap_value, b.shap_value) < 0 AND greatest(a.shap_value,
       b.shap_value) > 0) AS n_opposite
FROM attributions AS a JOIN attributions AS b USING (instance_id, feature)
WHERE a.model < b.model
GROUP BY ALL
