stored AS (SELECT * REPLACE (if(isfinite(trip_distance), trip_distance, NULL) AS trip_distance) FROM stored_features)
