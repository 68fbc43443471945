-- The request features that lie outside the range of the labelled trips.
WITH $derived,
$requests,
ranges AS (
    SELECT feature, min(v) AS train_min, max(v) AS train_max
    FROM (SELECT unnest($feature_names) AS feature, unnest([$features]) AS v FROM derived WHERE fare_amount IS NOT NULL)
    GROUP BY feature
)
SELECT DISTINCT request_id, feature, feature_value, train_min, train_max
FROM (SELECT request_id, unnest($feature_names) AS feature, unnest([$features]) AS feature_value FROM requests)
JOIN ranges USING (feature)
WHERE feature_value NOT BETWEEN train_min AND train_max
