-- Build the feature table from all trips, one row per key, and read it back.
WITH $derived,
$longest_per_key
SELECT trip_sk, $features FROM longest_per_key
