-- The trip keys that occur more than once, telling copies from conflicts.
WITH $derived
SELECT trip_sk, count(*) AS n_rows,
       count(DISTINCT (tpep_dropoff_datetime, trip_distance, fare_amount)) AS n_distinct_rows,
       count(DISTINCT (trip_duration, trip_distance)) AS n_feature_variants, min(fare_amount) AS min_fare,
       max(fare_amount) AS max_fare
FROM derived
WHERE trip_sk IS NOT NULL
GROUP BY trip_sk
HAVING count(*) > 1
