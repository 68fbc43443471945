-- The ten keyed trips that the champion misses most in each pickup ZIP code.
WITH $derived,
$champion,
inputs AS (FROM derived WHERE fare_amount IS NOT NULL AND trip_sk IS NOT NULL),
$scored
SELECT pickup_zip,
       (row_number() OVER (
           PARTITION BY pickup_zip ORDER BY abs(fare_amount - predicted_fare) DESC, trip_sk, fare_amount, predicted_fare
       ))::INT AS error_rank,
       trip_sk, fare_amount, predicted_fare, fare_amount - predicted_fare AS residual
FROM scored
QUALIFY error_rank <= 10
