-- Every attribution with its feature's strongest interaction partner and that partner's value.
WITH $delivered,
blocks AS (
    SELECT *, (row_number() OVER (PARTITION BY model, feature ORDER BY feature_value NULLS LAST, instance_id) - 1)
              // greatest(1, least(50, count(*) OVER (PARTITION BY model, feature) // 10)) AS block
    FROM delivered
),
others AS (SELECT model, instance_id, feature AS partner, feature_value AS partner_value FROM delivered),
correlations AS (
    SELECT model, feature, partner, block, abs(corr(shap_value, partner_value)) AS strength
    FROM blocks JOIN others USING (model, instance_id)
    WHERE partner_value IS NOT NULL
    GROUP BY ALL
    HAVING min(shap_value) < max(shap_value) AND min(partner_value) < max(partner_value)
),
partners AS (
    SELECT model, feature, partner, coalesce(sum(strength), 0) AS partner_score
    FROM (SELECT DISTINCT model, feature FROM delivered)
    JOIN (SELECT DISTINCT model, partner FROM others) USING (model)
    LEFT JOIN correlations USING (model, feature, partner)
    WHERE partner <> feature
    GROUP BY model, feature, partner
    QUALIFY row_number() OVER (PARTITION BY model, feature ORDER BY round(partner_score, 6) DESC, partner) = 1
)
SELECT model, feature, instance_id, feature_value, shap_value, partner, partner_score, partner_value
FROM delivered LEFT JOIN partners USING (model, feature) LEFT JOIN others USING (model, instance_id, partner)
