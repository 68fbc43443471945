-- Every trip's pickup time and its weekday, Sunday 1 to Saturday 7.
WITH $derived
SELECT tpep_pickup_datetime, trip_dow FROM derived
