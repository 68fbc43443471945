-- Every streamed trip scored from its stored features, or from derived ones where the lookup misses.
WITH $derived,
$stored,
$champion,
inputs AS (
    SELECT stored.*, fare_amount, 'stored' AS feature_source FROM derived JOIN stored USING (trip_sk)
    UNION ALL BY NAME
    SELECT *, 'derived' AS feature_source FROM derived ANTI JOIN stored USING (trip_sk)
),
$scored
SELECT trip_sk, feature_source, fare_amount, predicted_fare, fare_amount - predicted_fare AS residual FROM scored
