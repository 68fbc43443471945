-- The requests as input for the challenger of `fare_lite`; those with an oversized input are quarantined.
WITH $requests
SELECT request_id, trip_distance, trip_pickup_hour::INT AS trip_pickup_hour, pickup_zip::INT AS pickup_zip,
       trip_duration::INT AS trip_duration, trip_dow::INT AS trip_dow
FROM requests
WHERE least(0, trip_pickup_hour, pickup_zip, trip_duration, trip_dow) >= -2147483648
  AND greatest(0, trip_pickup_hour, pickup_zip, trip_duration, trip_dow) <= 2147483647
