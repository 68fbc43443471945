-- Every trip's route and pickup time, with the key hashed from them.
WITH $derived
SELECT dropoff_zip, pickup_zip, tpep_pickup_datetime, trip_sk FROM derived
