-- Every trip's pickup time and its day of the month.
WITH $derived
SELECT tpep_pickup_datetime, trip_day FROM derived
