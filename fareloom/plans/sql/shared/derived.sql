clean_trips AS (
    SELECT * REPLACE (if(isfinite(trip_distance), trip_distance, NULL) AS trip_distance,
                      if(isfinite(fare_amount), fare_amount, NULL) AS fare_amount)
    FROM trips
),
derived AS (
    SELECT sha256(dropoff_zip || '-' || pickup_zip || '-' || tpep_pickup_datetime) AS trip_sk,
           dropoff_zip,
           pickup_zip,
           month(tpep_pickup_datetime)::INT AS trip_month,
           day(tpep_pickup_datetime)::INT AS trip_day,
           (dayofweek(tpep_pickup_datetime) + 1)::INT AS trip_dow,
           hour(tpep_pickup_datetime)::INT AS trip_pickup_hour,
           date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_duration,
           trip_distance,
           fare_amount,
           tpep_pickup_datetime,
           tpep_dropoff_datetime
    FROM clean_trips
)
