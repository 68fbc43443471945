-- Each feature's range and missing values per pickup day, kept up to date from the trip stream.
WITH $derived
SELECT tpep_pickup_datetime::DATE AS pickup_date, feature, count(v) AS n_values, count(*) - count(v) AS n_missing,
       min(v) AS min_value, max(v) AS max_value
FROM (SELECT tpep_pickup_datetime, unnest($feature_names) AS feature, unnest([$features]) AS v FROM derived)
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
