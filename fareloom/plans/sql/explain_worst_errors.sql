-- The champion's hundred worst misses among the keyed trips, each explained feature by feature.
WITH $derived,
$champion,
inputs AS (
    SELECT DISTINCT trip_sk, $features, fare_amount FROM derived WHERE trip_sk IS NOT NULL AND fare_amount IS NOT NULL
),
$scored,
to_explain AS (
    SELECT *, row_number() OVER (
        ORDER BY abs(fare_amount - predicted_fare) DESC, trip_sk, fare_amount, trip_duration NULLS LAST,
                 trip_distance NULLS LAST
    ) AS error_rank
    FROM scored
    QUALIFY error_rank <= 100
),
$explained
SELECT error_rank::INT AS error_rank, feature, trip_sk, fare_amount, predicted_fare, feature_value, shap_value,
       base_value
FROM explained JOIN to_explain USING (row_id)
