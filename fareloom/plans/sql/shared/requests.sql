requests AS (
    SELECT * EXCLUDE (note) REPLACE (if(isfinite(trip_distance), trip_distance, NULL) AS trip_distance)
    FROM scoring_requests
),
narrow_requests AS (
    SELECT * FROM requests
    WHERE least(0, dropoff_zip, pickup_zip, trip_month, trip_day, trip_dow, trip_pickup_hour, trip_duration)
        >= -2147483648
      AND greatest(0, dropoff_zip, pickup_zip, trip_month, trip_day, trip_dow, trip_pickup_hour, trip_duration)
          <= 2147483647
)
