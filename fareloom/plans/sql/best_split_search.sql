-- Each feature's single best split of the fare: a quick screen of which features matter.
WITH $derived,
per_value AS (
    SELECT feature, threshold, count(*) AS n, sum(fare_amount) AS fares
    FROM (SELECT fare_amount, unnest($feature_names) AS feature, unnest([$features]) AS threshold FROM derived)
    WHERE fare_amount IS NOT NULL
    GROUP BY ALL
),
candidates AS (
    SELECT feature, threshold, (sum(n) OVER up_to)::BIGINT AS n_left, (sum(n) OVER whole - n_left)::BIGINT AS n_right,
           sum(fares) OVER up_to / n_left AS left_mean,
           (sum(fares) OVER whole - sum(fares) OVER up_to) / n_right AS right_mean,
           n_left * n_right / (n_left + n_right) * (left_mean - right_mean) ** 2 AS gain
    FROM per_value
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY threshold NULLS LAST)
    QUALIFY threshold < max(threshold) OVER whole
)
SELECT * FROM (FROM candidates QUALIFY gain >= max(gain) OVER (PARTITION BY feature) * (1 - 1e-9))
QUALIFY threshold = min(threshold) OVER (PARTITION BY feature)
