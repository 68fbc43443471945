-- A catalog table created from the log and then extended by the champion's scores for the feature table.
WITH $stored,
$logged,
$champion,
inputs AS (SELECT * REPLACE (trip_duration::INT AS trip_duration) FROM stored),
$scored
SELECT * FROM logged
UNION ALL BY NAME
SELECT $features, predicted_fare, $stamp, trip_sk FROM scored
