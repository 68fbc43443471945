-- Every trip's key and fare: the rows for which a training set looks up features.
WITH $derived
SELECT trip_sk, fare_amount FROM derived
