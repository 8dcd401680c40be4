-- uses: feature_values
WITH known AS (
    SELECT feature, active, nullif(value, 'NaN'::DOUBLE) AS v
    FROM feature_values
    WHERE split = 'train' AND in_model
),
placed AS (
    SELECT
        *,
        rank() OVER (PARTITION BY feature ORDER BY v NULLS LAST) - 1 AS smaller,
        count(v) OVER (PARTITION BY feature) AS n
    FROM known
)
SELECT
    feature,
    if(v IS NULL, -1, 10 * smaller // n)::INTEGER AS decile,
    count(*) AS n_repos,
    count(*) FILTER (active) AS n_active,
    avg(active::DOUBLE) AS active_rate,
    min(v) AS min_value,
    max(v) AS max_value
FROM placed
GROUP BY ALL
