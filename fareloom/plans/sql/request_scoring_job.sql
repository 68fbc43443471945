-- Score the distinct requests that fit the model's input, and return what was added to a copy of the log.
WITH $requests,
$champion,
inputs AS (SELECT DISTINCT * FROM narrow_requests),
$scored
SELECT request_id, dropoff_zip::INT AS dropoff_zip, pickup_zip::INT AS pickup_zip, trip_month::INT AS trip_month,
       trip_day::INT AS trip_day, trip_dow::INT AS trip_dow, trip_pickup_hour::INT AS trip_pickup_hour,
       trip_duration::INT AS trip_duration, trip_distance, predicted_fare, $stamp
FROM scored
