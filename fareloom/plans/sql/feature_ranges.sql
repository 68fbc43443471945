-- The least and greatest value of every feature over all trips, and how often it is missing.
WITH $derived
SELECT feature, min(v) AS min_value, max(v) AS max_value, count(v) AS n_values, count(present) - count(v) AS n_missing
FROM (SELECT unnest($feature_names) AS feature)
LEFT JOIN (
    SELECT unnest($feature_names) AS feature, unnest([$features]) AS v, true AS present FROM derived
) USING (feature)
GROUP BY feature
