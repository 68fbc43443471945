-- The five stored feature rows with the smallest keys.
WITH $stored
SELECT (row_number() OVER (ORDER BY trip_sk))::INT AS example_no, trip_sk, $features
FROM stored
QUALIFY example_no <= 5
