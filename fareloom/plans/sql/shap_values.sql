-- The champion's prediction for every stored trip, split into the exact contributions of its features.
WITH $stored,
$champion,
inputs AS (FROM stored),
$scored,
to_explain AS (FROM numbered),
$explained
SELECT trip_sk, feature, feature_value, shap_value, base_value FROM explained JOIN numbered USING (row_id)
