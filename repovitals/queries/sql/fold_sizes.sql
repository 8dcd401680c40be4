-- uses: assign_folds
SELECT
    k::INTEGER AS fold,
    count(*) FILTER (f.fold != k) AS n_fit,
    count(*) FILTER (f.fold = k) AS n_valid,
    count(*) FILTER (f.fold != k AND active) AS n_fit_active,
    count(*) FILTER (f.fold = k AND active) AS n_valid_active
FROM (SELECT *, unnest(range(4)) AS k FROM assign_folds JOIN train_repos USING (repo_id)) f
GROUP BY k
