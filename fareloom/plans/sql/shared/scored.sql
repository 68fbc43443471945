-- Walks every row of `inputs` down every tree of `models`, for up to six splits. A leaf leads to itself.
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id,
           [dropoff_zip, pickup_zip, trip_month, trip_day, trip_dow, trip_pickup_hour,
            trip_duration, trip_distance] AS x
    FROM inputs
),
slots AS (
    SELECT unnest(['dropoff_zip', 'pickup_zip', 'trip_month', 'trip_day', 'trip_dow', 'trip_pickup_hour',
                   'trip_duration', 'trip_distance']) AS feature,
           unnest(range(1, 9)) AS slot
),
nodes AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY run_id, tree_id) AS tree,
           (tree << 32) + node_id AS id,
           (tree << 32) + if(left_id < 0, node_id, left_id) AS yes,
           (tree << 32) + if(left_id < 0, node_id, right_id) AS no
    FROM model_nodes SEMI JOIN models USING (run_id) LEFT JOIN slots USING (feature)
),
walks AS NOT MATERIALIZED (
    SELECT row_id, x, a.run_id, a.tree_id, g.tree_weight * g.leaf_value AS step,
           [a.node_id, b.node_id, c.node_id, d.node_id, e.node_id, f.node_id, g.node_id] AS path
    FROM numbered
    JOIN nodes AS a ON a.node_id = 0
    LEFT JOIN nodes AS b ON b.id = if(coalesce(x[a.slot] <= a.threshold, a.missing_left), a.yes, a.no)
    LEFT JOIN nodes AS c ON c.id = if(coalesce(x[b.slot] <= b.threshold, b.missing_left), b.yes, b.no)
    LEFT JOIN nodes AS d ON d.id = if(coalesce(x[c.slot] <= c.threshold, c.missing_left), c.yes, c.no)
    LEFT JOIN nodes AS e ON e.id = if(coalesce(x[d.slot] <= d.threshold, d.missing_left), d.yes, d.no)
    LEFT JOIN nodes AS f ON f.id = if(coalesce(x[e.slot] <= e.threshold, e.missing_left), e.yes, e.no)
    LEFT JOIN nodes AS g ON g.id = if(coalesce(x[f.slot] <= f.threshold, f.missing_left), f.yes, f.no)
),
scored AS (
    SELECT *
    FROM (SELECT row_id, run_id, sum(step) AS predicted_fare FROM walks GROUP BY ALL)
    JOIN numbered USING (row_id)
    JOIN models USING (run_id)
)
