-- One row per repository and feature, with whether the model uses that feature.
-- uses: feature_table
SELECT *, feature NOT IN (
    'n_max_repocnt', 'author_timezonedelta', 'n_open_issues', 'ave_issue_body_len',
    'n_open_pulls', 'n_recent_stars', 'author_timezonedelta_ave') AS in_model
FROM (
    SELECT split, repo_id, active, COLUMNS(* EXCLUDE (split, repo_id, active, repo_url))::DOUBLE
    FROM feature_table
)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (split, repo_id, active))))
