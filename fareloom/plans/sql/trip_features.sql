-- Every trip as its key, eight features and fare.
WITH $derived
SELECT trip_sk, $features, fare_amount FROM derived
