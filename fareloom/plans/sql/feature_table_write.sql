-- Publish the stored features as a keyed table, which checks their keys, and read it back.
WITH $stored
SELECT trip_sk, $features FROM stored
