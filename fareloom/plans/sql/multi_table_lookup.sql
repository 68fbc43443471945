-- A training set from two tables: stored duration and distance by trip, traffic and stands by zone and hour.
WITH $derived,
$stored
SELECT trip_sk, pickup_zip, trip_pickup_hour, trip_duration, trip_distance,
       if(isfinite(traffic_index), traffic_index, NULL) AS traffic_index, open_stands, fare_amount
FROM (SELECT trip_sk, pickup_zip, trip_pickup_hour, fare_amount FROM derived)
LEFT JOIN (SELECT trip_sk, trip_duration, trip_distance FROM stored) USING (trip_sk)
LEFT JOIN zone_hour_features USING (pickup_zip, trip_pickup_hour)
