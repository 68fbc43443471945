-- A training set: every trip's key and fare with the features stored under that key, or nulls.
WITH $derived,
$stored
SELECT trip_sk, $features, fare_amount
FROM (SELECT trip_sk, fare_amount FROM derived) LEFT JOIN stored USING (trip_sk)
