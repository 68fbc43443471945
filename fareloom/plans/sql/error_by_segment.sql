-- The champion's errors by pickup ZIP code and hour, by each alone, and overall.
WITH $derived,
$champion,
inputs AS (FROM derived WHERE fare_amount IS NOT NULL),
$scored
SELECT ['zip_hour', 'zip', 'hour', 'all'][grouping(pickup_zip, trip_pickup_hour) + 1] AS segment, pickup_zip,
       trip_pickup_hour,
       count(*) AS n, avg(residual) AS mean_residual, avg(abs(residual)) AS mae, sqrt(avg(residual * residual)) AS rmse,
       list_sort(list(abs(residual)))[(count(*) + 1) // 2] AS median_abs_error
FROM (SELECT *, fare_amount - predicted_fare AS residual FROM scored)
GROUP BY CUBE (pickup_zip, trip_pickup_hour)
HAVING count(*) > 0
