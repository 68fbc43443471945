longest_per_key AS (
    SELECT *, count(*) OVER (PARTITION BY trip_sk) AS n_trips
    FROM derived
    WHERE trip_sk IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_sk ORDER BY trip_duration DESC NULLS LAST,
    trip_distance DESC NULLS LAST) = 1
)
