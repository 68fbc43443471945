-- Champion against challenger on the same labelled trips, month by month and overall.
WITH $derived,
$champion_and_challenger,
inputs AS (FROM derived WHERE fare_amount IS NOT NULL),
$scored,
errors AS (
    SELECT row_id, coalesce(strftime(tpep_pickup_datetime, '%Y-%m'), 'unknown') AS period,
           max(abs(fare_amount - predicted_fare)) FILTER (alias_name = 'champion') AS a,
           max(abs(fare_amount - predicted_fare)) FILTER (alias_name = 'challenger') AS b
    FROM scored
    GROUP BY ALL
)
SELECT coalesce(period, 'all') AS pickup_month, count(*) AS n, avg(a) AS champion_mae, avg(b) AS challenger_mae,
       sqrt(avg(a * a)) AS champion_rmse, sqrt(avg(b * b)) AS challenger_rmse,
       count(*) FILTER (a < b) AS champion_wins, count(*) FILTER (b < a) AS challenger_wins
FROM errors
GROUP BY ROLLUP (period)
