-- Merge all trips into a copy of the feature table and read it back, with each key's merge action.
WITH $derived,
$longest_per_key,
$stored,
fresh AS (SELECT trip_sk, $features FROM longest_per_key),
same AS (SELECT * FROM fresh INTERSECT SELECT trip_sk, $features FROM stored)
SELECT *, CASE WHEN trip_sk IN (SELECT trip_sk FROM same) THEN 'unchanged'
               WHEN trip_sk IN (SELECT trip_sk FROM stored) THEN 'updated'
               ELSE 'inserted' END AS merge_action
FROM fresh
UNION ALL
SELECT trip_sk, $features, 'kept' FROM stored ANTI JOIN fresh USING (trip_sk)
