-- The champion's and the challenger's attributions for every stored trip, stacked in one table.
WITH $stored,
$champion_and_challenger,
inputs AS (FROM stored),
$scored,
to_explain AS (FROM numbered),
$explained
SELECT alias_name AS model, trip_sk, feature, feature_value, shap_value, base_value
FROM explained JOIN numbered USING (row_id) JOIN models USING (run_id)
