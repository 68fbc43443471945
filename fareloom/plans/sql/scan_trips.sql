-- The raw trips, checked against their schema, with NaN and infinities as null.
WITH $derived
SELECT * FROM clean_trips
