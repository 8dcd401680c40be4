-- uses: feature_values
WITH variables AS (
    SELECT repo_id, feature, if(isfinite(value), value, NULL) AS v
    FROM feature_values
    WHERE split = 'train' AND in_model
    UNION ALL SELECT repo_id, 'active', active::DOUBLE FROM train_repos
)
SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    count(a.v + b.v) AS n_rows,
    nullif(corr(a.v, b.v), 'NaN'::DOUBLE) AS correlation
FROM variables a
JOIN variables b ON a.repo_id = b.repo_id AND a.feature < b.feature
GROUP BY ALL
