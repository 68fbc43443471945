-- Every trip's key and fare with the estimate of the rule-based tariff.
WITH $derived
SELECT trip_sk, fare_amount, $tariff FROM derived
