(2.8 + 1.9 * coalesce(trip_distance, 0) + 0.32 * coalesce(trip_duration, 0)::DOUBLE)
           * if(trip_pickup_hour BETWEEN 16 AND 19, 1.2, 1) AS predicted_fare
