-- Each model's champion and challenger on the held-out trips, and which of them is the champion afterwards.
WITH $derived,
models AS (FROM model_aliases JOIN model_versions USING (model_name, version)),
inputs AS (FROM derived WHERE fare_amount IS NOT NULL AND $split_bucket < 20),
$scored,
errors AS (SELECT model_name, alias_name, $fare_errors FROM scored GROUP BY model_name, alias_name),
contests AS (
    SELECT model_name,
           max(version) FILTER (alias_name = 'champion') AS old_champion,
           max(version) FILTER (alias_name = 'challenger') AS challenger,
           (SELECT count(*) FROM inputs) AS n,
           max(rmse) FILTER (alias_name = 'champion') AS champion_rmse,
           max(rmse) FILTER (alias_name = 'challenger') AS challenger_rmse
    FROM (SELECT DISTINCT model_name FROM model_versions)
    LEFT JOIN model_aliases USING (model_name)
    LEFT JOIN errors USING (model_name, alias_name)
    GROUP BY model_name
)
SELECT *, challenger_rmse IS NOT NULL AND coalesce(champion_rmse - challenger_rmse > 1e-9, true) AS promoted,
       if(promoted, challenger, old_champion) AS new_champion
FROM contests
