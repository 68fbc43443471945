-- Score the stored trips that have no prediction yet, and return what was added to a copy of the log.
WITH $stored,
$logged,
$champion,
inputs AS (FROM stored ANTI JOIN (FROM logged WHERE predicted_fare IS NOT NULL) USING (trip_sk)),
$scored
SELECT trip_sk, predicted_fare, $stamp FROM scored
