-- Per day, how many trips would find no features, or stale ones, in the feature table.
WITH $derived,
$stored
SELECT pickup_date,
       count(*) AS n_trips,
       count(*) FILTER (trip_sk IS NULL) AS n_no_key,
       count(*) FILTER (trip_sk IS NOT NULL AND kept IS NULL) AS n_absent,
       count(*) FILTER (kept IS NOT DISTINCT FROM fresh) AS n_current,
       count(*) FILTER (kept IS NOT NULL AND kept IS DISTINCT FROM fresh) AS n_stale
FROM (SELECT trip_sk, tpep_pickup_datetime::DATE AS pickup_date, [$features] AS fresh FROM derived)
LEFT JOIN (SELECT trip_sk, [$features] AS kept FROM stored) USING (trip_sk)
GROUP BY pickup_date
