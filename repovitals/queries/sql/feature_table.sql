-- uses: listed, file_features, commit_features, issue_features, final_features
WITH pull_counts AS (
    SELECT
        split,
        repo_id,
        count(pull_id) AS n_pulls,
        count(*) FILTER (state = 'open') AS n_open_pulls,
        n_open_pulls / (n_pulls + 0.01::DOUBLE) AS pull_open_ratio
    FROM listed
    LEFT JOIN pulls USING (repo_id)
    GROUP BY split, repo_id
)
SELECT *
FROM (SELECT split, repo_id, active FROM listed)
JOIN file_features USING (split, repo_id)
JOIN (SELECT * EXCLUDE (repo_url) FROM commit_features) USING (split, repo_id)
JOIN issue_features USING (split, repo_id)
JOIN pull_counts USING (split, repo_id)
JOIN final_features USING (split, repo_id)
