-- The feature table with every integer feature narrowed to 32 bits.
WITH $stored
SELECT * REPLACE (trip_duration::INT AS trip_duration) FROM stored
