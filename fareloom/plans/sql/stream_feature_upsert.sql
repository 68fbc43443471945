-- A copy of the feature table after all trips have streamed into it, with each key's number of trips.
WITH $derived,
$longest_per_key,
$stored
SELECT trip_sk, $features, n_trips FROM longest_per_key
UNION ALL
SELECT trip_sk, $features, 0 FROM stored ANTI JOIN longest_per_key USING (trip_sk)
