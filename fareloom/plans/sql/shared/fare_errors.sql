count(predicted_fare) AS n,
       CASE WHEN count(predicted_fare) < 2 THEN NULL
            WHEN min(fare_amount) = max(fare_amount) THEN bool_and(fare_amount = predicted_fare)::INT
            ELSE 1 - avg((fare_amount - predicted_fare) ** 2) / var_pop(fare_amount) END AS r2,
       avg(abs(fare_amount - predicted_fare)) AS mae,
       avg((fare_amount - predicted_fare) ** 2) AS mse,
       sqrt(avg((fare_amount - predicted_fare) ** 2)) AS rmse
