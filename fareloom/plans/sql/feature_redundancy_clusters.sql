-- Distances and clusters of features that say the same about the fare, from bin means.
WITH $derived,
complete AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, fare_amount, [$features] AS x FROM derived
    WHERE list_count([$features, fare_amount]) = 9
),
binned AS (
    SELECT row_id, fare_amount, feature,
           32 * (rank() OVER (PARTITION BY feature ORDER BY v) - 1) // count(*) OVER (PARTITION BY feature) AS bin
    FROM (SELECT row_id, fare_amount, unnest($feature_names) AS feature, unnest(x) AS v FROM complete)
),
own AS (SELECT row_id, feature AS i, avg(fare_amount) OVER (PARTITION BY feature, bin) AS g FROM binned),
imitated AS (
    SELECT i, feature AS j, g, avg(g) OVER (PARTITION BY i, feature, bin) AS h FROM own JOIN binned USING (row_id)
),
names AS (SELECT unnest($feature_names) AS name),
directed AS (
    SELECT i, j, if(max(g) - min(g) > 1e-9, 1 - var_pop(h) / var_pop(g), 1) AS d
    FROM (SELECT a.name AS i, b.name AS j FROM names AS a, names AS b WHERE i <> j) LEFT JOIN imitated USING (i, j)
    GROUP BY ALL
),
reachable AS (
    WITH RECURSIVE reach AS (
        SELECT i AS origin, i AS target FROM directed
        UNION
        SELECT origin, if(target = i, j, i) FROM reach JOIN directed ON target IN (i, j) AND d <= 0.5
    )
    SELECT origin, min(target) AS smallest FROM reach GROUP BY origin
)
SELECT a.origin AS feature_a, b.origin AS feature_b, min(d) AS distance, a.smallest AS cluster_a,
       b.smallest AS cluster_b
FROM directed JOIN reachable AS a ON a.origin = least(i, j) JOIN reachable AS b ON b.origin = greatest(i, j)
GROUP BY ALL
