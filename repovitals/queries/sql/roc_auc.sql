-- uses: baseline_scores
SELECT
    count(*) FILTER (active) AS n_active,
    count(*) FILTER (NOT active) AS n_inactive,
    (
        SELECT avg((sign(a.latest - b.latest) + 1) / 2)
        FROM baseline_scores a
        JOIN baseline_scores b ON a.active > b.active
    ) AS auc
FROM train_repos
