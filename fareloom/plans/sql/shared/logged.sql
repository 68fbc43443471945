logged AS (
    SELECT * REPLACE (if(isfinite(trip_distance), trip_distance, NULL) AS trip_distance,
                      if(isfinite(predicted_fare), predicted_fare, NULL) AS predicted_fare)
    FROM prediction_log
)
