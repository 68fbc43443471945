-- Week by week, how far each feature's distribution in the distinct requests has moved from the trips.
WITH $derived,
$requests,
observed AS (
    SELECT week_start, unnest($feature_names) AS feature, unnest([$features]) AS v
    FROM (
        SELECT DISTINCT *, date_trunc('week', requested_at)::DATE AS week_start FROM requests
        UNION ALL BY NAME
        SELECT * FROM derived
    )
),
cuts AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (
        SELECT feature, list(v ORDER BY v) AS sorted FROM observed WHERE week_start IS NULL AND v IS NOT NULL
        GROUP BY feature
    )
),
shares AS (
    SELECT week_start, feature, bin, sum(count(*)) OVER (PARTITION BY week_start, feature) AS n, count(*) / n AS portion
    FROM (
        SELECT *, if(v IS NULL, 10, coalesce(len([c FOR c IN cuts IF c < v]), 0)) AS bin
        FROM observed LEFT JOIN cuts USING (feature)
    )
    GROUP BY week_start, feature, bin
),
compared AS (
    SELECT week_start, feature, grid.n, greatest(0.0001, week.portion) AS q, greatest(0.0001, baseline.portion) AS p
    FROM (
        SELECT DISTINCT week_start, feature, n, unnest(range(11)) AS bin FROM shares WHERE week_start IS NOT NULL
    ) AS grid
    LEFT JOIN shares AS week USING (week_start, feature, bin)
    LEFT JOIN (SELECT feature, bin, portion FROM shares WHERE week_start IS NULL) AS baseline USING (feature, bin)
)
SELECT week_start, feature, n::BIGINT AS n_requests, sum((q - p) * ln(q / p)) AS psi FROM compared GROUP BY ALL
