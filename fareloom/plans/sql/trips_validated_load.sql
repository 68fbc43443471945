-- Store the usable trips, quarantine those without a key or fare, and count both per day.
WITH $derived
SELECT tpep_pickup_datetime::DATE AS pickup_date,
       CASE WHEN trip_sk IS NULL THEN 'no_key' WHEN fare_amount IS NULL THEN 'no_label' ELSE 'ok' END AS status,
       count(*) AS n_rows,
       sum(fare_amount) AS fare_sum
FROM derived
GROUP BY ALL
