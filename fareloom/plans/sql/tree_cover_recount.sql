-- Today's trips counted through every node of the champion, beside the covers it was trained with.
WITH $derived,
$champion,
inputs AS (FROM derived),
$scored,
counts AS (
    SELECT tree_id, node_id, count(*) AS reached, count(*) FILTER (left_id >= 0 AND x[slot] IS NULL) AS lacking
    FROM (SELECT x, tree_id, unnest(list_distinct(path)) AS node_id FROM walks) JOIN nodes USING (tree_id, node_id)
    GROUP BY ALL
)
SELECT tree_id, node_id, coalesce(reached, 0) AS n_trips, coalesce(lacking, 0) AS n_missing,
       n_trips / nullif((SELECT count(*) FROM trips), 0) AS trips_share,
       cover / max(cover) OVER (PARTITION BY tree_id) AS cover_share
FROM nodes LEFT JOIN counts USING (tree_id, node_id)
