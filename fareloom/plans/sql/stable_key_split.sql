-- Every trip with its side of a split by key, which retraining on more trips never changes.
WITH $derived
SELECT trip_sk, fare_amount, $split_bucket AS split_bucket, if(split_bucket < 20, 'test', 'train') AS split_name
FROM derived
