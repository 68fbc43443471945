-- Every trip as its key, one ordered array of feature values, and its label.
WITH $derived
SELECT trip_sk, [$features] AS features, fare_amount AS label FROM derived
