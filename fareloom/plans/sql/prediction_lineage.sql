-- The feature table scored by the champion and stamped with the run time, model URI and run id.
WITH $stored,
$champion,
inputs AS (FROM stored),
$scored
SELECT trip_sk, $features, predicted_fare, $stamp FROM scored
