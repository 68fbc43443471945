-- Every trip's start, end and the whole minutes between them.
WITH $derived
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_duration FROM derived
