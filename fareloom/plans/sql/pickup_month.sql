-- Every trip's pickup time and its month, 1 to 12.
WITH $derived
SELECT tpep_pickup_datetime, trip_month FROM derived
