-- uses: baseline_scores
WITH points AS (
    SELECT DISTINCT
        latest AS threshold,
        count(*) FILTER (active) OVER (ORDER BY latest DESC) AS tp,
        count(*) FILTER (NOT active) OVER (ORDER BY latest DESC) AS fp
    FROM baseline_scores
    WHERE split = 'train'
    UNION ALL SELECT NULL, 0, 0
)
SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr
FROM points
