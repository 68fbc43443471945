delivered AS (SELECT * REPLACE (if(isfinite(feature_value), feature_value, NULL) AS feature_value) FROM attributions)
