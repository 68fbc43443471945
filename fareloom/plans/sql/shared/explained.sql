-- Shapley values by their definition, leaf by leaf. Sets of a leaf's features are bit masks. Follows `scored`.
cells AS (SELECT row_id, feature, x[slot] AS feature_value FROM to_explain, slots),
path_steps AS (
    WITH RECURSIVE climb AS (
        SELECT tree, node_id AS leaf, node_id AS child FROM nodes WHERE left_id < 0
        UNION ALL
        SELECT climb.tree, leaf, node_id
        FROM climb JOIN nodes ON climb.tree = nodes.tree AND child IN (left_id, right_id)
    )
    SELECT climb.tree, leaf, parent.feature, parent.threshold, parent.missing_left,
           child = parent.left_id AS went_left, below.cover / parent.cover AS ratio
    FROM climb
    JOIN nodes AS parent ON climb.tree = parent.tree AND child IN (parent.left_id, parent.right_id)
    JOIN nodes AS below ON climb.tree = below.tree AND child = below.node_id
),
players AS (
    SELECT tree, leaf, feature, product(ratio) AS ratio,
           coalesce(max(threshold) FILTER (NOT went_left), '-inf') AS above,
           coalesce(min(threshold) FILTER (went_left), 'inf') AS up_to,
           bool_and(went_left = missing_left) AS takes_missing,
           1 << (row_number() OVER (PARTITION BY tree, leaf ORDER BY feature) - 1) AS flag,
           count(*) OVER (PARTITION BY tree, leaf) AS width
    FROM path_steps
    GROUP BY tree, leaf, feature
),
subsets AS (
    SELECT tree, leaf, width, subset, product(if(subset & flag > 0, 1, ratio)) AS reach
    FROM (SELECT *, unnest(range(1 << width)) AS subset FROM players)
    GROUP BY ALL
),
passes AS (
    SELECT row_id, tree, leaf,
           bit_or(if(coalesce(feature_value > above AND feature_value <= up_to, takes_missing), flag, 0)) AS passed
    FROM players JOIN cells USING (feature)
    GROUP BY ALL
),
gains AS (
    SELECT tree, leaf, passed, feature,
           sum(factorial(bit_count(a.subset)) * factorial((a.width - bit_count(a.subset) - 1)::INT)
               / factorial(a.width::INT)
               * (if(b.subset & passed = b.subset, b.reach, 0) - if(a.subset & passed = a.subset, a.reach, 0))) AS gain
    FROM (SELECT DISTINCT tree, leaf, passed FROM passes)
    JOIN players USING (tree, leaf) JOIN subsets AS a USING (tree, leaf) JOIN subsets AS b USING (tree, leaf)
    WHERE a.subset & flag = 0 AND b.subset = a.subset | flag
    GROUP BY ALL
),
leaves AS (
    SELECT run_id, tree, node_id AS leaf, tree_weight * leaf_value AS worth,
           cover / sum(cover) OVER (PARTITION BY tree) AS reach
    FROM nodes WHERE left_id < 0
),
explained AS (
    SELECT row_id, run_id, feature, feature_value, coalesce(shap_value, 0) AS shap_value, base_value
    FROM (SELECT row_id, run_id FROM scored)
    JOIN cells USING (row_id)
    JOIN (SELECT run_id, sum(worth * reach) AS base_value FROM leaves GROUP BY ALL) USING (run_id)
    LEFT JOIN (
        SELECT row_id, run_id, feature, sum(worth * gain) AS shap_value
        FROM passes JOIN gains USING (tree, leaf, passed) JOIN leaves USING (tree, leaf)
        GROUP BY ALL
    ) USING (row_id, run_id, feature)
)
