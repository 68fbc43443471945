-- The log after two weekly runs of the champion, between which the feature table was refreshed from the trips.
WITH $derived,
$longest_per_key,
$stored,
$logged,
$champion,
inputs AS (
    SELECT trip_sk, $features, 0 AS weeks FROM stored
    UNION ALL
    SELECT trip_sk, $features, 1 FROM longest_per_key
    UNION ALL
    SELECT trip_sk, $features, 1 FROM stored ANTI JOIN longest_per_key USING (trip_sk)
),
$scored,
stamped AS (SELECT trip_sk, $features, predicted_fare, $stamp, weeks FROM scored)
SELECT * EXCLUDE (weeks) REPLACE (prediction_timestamp + to_weeks(weeks) AS prediction_timestamp) FROM stamped
UNION ALL BY NAME
SELECT * FROM logged
