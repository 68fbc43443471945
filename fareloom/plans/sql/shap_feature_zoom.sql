-- How the model `forest` prices rides of up to five miles, coloured by pickup hour.
WITH $delivered,
colours AS (
    SELECT instance_id, feature_value AS colour_value FROM delivered
    WHERE model = 'forest' AND feature = 'trip_pickup_hour'
)
SELECT instance_id, feature_value, shap_value, colour_value
FROM delivered LEFT JOIN colours USING (instance_id)
WHERE model = 'forest' AND feature = 'trip_distance' AND feature_value BETWEEN 0 AND 5 AND shap_value BETWEEN -4 AND 2
