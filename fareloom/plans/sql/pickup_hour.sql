-- Every trip's pickup time and its hour, 0 to 23.
WITH $derived
SELECT tpep_pickup_datetime, trip_pickup_hour FROM derived
