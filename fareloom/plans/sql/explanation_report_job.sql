-- Store the champion's and the challenger's attributions, and rank their features side by side.
WITH $stored,
$champion_and_challenger,
inputs AS (FROM stored),
$scored,
to_explain AS (FROM numbered),
$explained
SELECT alias_name, feature, count(*) AS n, avg(abs(shap_value)) AS mean_abs_shap, min(shap_value) AS min_shap,
       max(shap_value) AS max_shap,
       (row_number() OVER (PARTITION BY alias_name ORDER BY mean_abs_shap DESC, feature))::INT AS importance_rank,
       any_value(base_value) AS base_value
FROM explained JOIN models USING (run_id)
GROUP BY alias_name, feature
