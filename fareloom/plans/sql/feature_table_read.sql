-- The feature table as it was last refreshed.
WITH $stored
SELECT trip_sk, $features FROM stored
