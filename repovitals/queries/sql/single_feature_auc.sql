-- The Mann-Whitney statistic, from mid-ranks.
-- uses: feature_values
WITH ranked AS (
    SELECT
        feature,
        active,
        rank() OVER (PARTITION BY feature ORDER BY value)
            + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid_rank
    FROM feature_values
    WHERE split = 'train' AND NOT isnan(value)
)
SELECT
    feature,
    count(*) FILTER (active) AS n_active,
    count(*) FILTER (NOT active) AS n_inactive,
    (avg(mid_rank) FILTER (active) - (n_active + 1) / 2) / nullif(n_inactive, 0) AS auc
FROM ranked
GROUP BY feature
