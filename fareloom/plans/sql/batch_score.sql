-- Every trip's key and fare with the champion's prediction.
WITH $derived,
$champion,
inputs AS (FROM derived),
$scored
SELECT trip_sk, fare_amount, predicted_fare FROM scored
