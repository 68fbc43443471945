-- For every explained instance, up to ten steps from the base value to the prediction.
WITH $delivered,
placed AS (
    SELECT *, row_number() OVER (PARTITION BY model, instance_id ORDER BY abs(shap_value) DESC, feature) AS place,
              place >= 10 AND count(*) OVER (PARTITION BY model, instance_id) > 10 AS merged
    FROM delivered
),
steps AS (
    SELECT model, instance_id, least(place, 10)::INT AS step_no, if(merged, NULL, feature) AS feature,
           if(merged, NULL, feature_value) AS feature_value, count(*)::INT AS n_features,
           sum(shap_value) AS contribution, base_value
    FROM placed
    GROUP BY ALL
)
SELECT * EXCLUDE (base_value),
       base_value + sum(contribution) OVER so_far - contribution AS start_value,
       base_value + sum(contribution) OVER so_far AS end_value
FROM steps
WINDOW so_far AS (PARTITION BY model, instance_id ORDER BY step_no)
