-- The champion's feature importance per day, from explaining each streamed request.
WITH $requests,
$champion,
inputs AS (SELECT DISTINCT * FROM requests),
$scored,
to_explain AS (FROM numbered),
$explained
SELECT requested_at::DATE AS request_date, feature, count(*) AS n, avg(shap_value) AS mean_shap,
       avg(abs(shap_value)) AS mean_abs_shap
FROM explained JOIN numbered USING (row_id)
GROUP BY ALL
