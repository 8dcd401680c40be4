-- uses: listed, commit_measures
WITH wanted AS (
    SELECT
        *,
        unnest(range(DATE '2021-01-01', DATE '2022-01-02', INTERVAL 3 MONTH))::DATE AS as_of
    FROM listed
)
SELECT split, repo_id, w.as_of, coalesce(COLUMNS(m.* EXCLUDE (repo_url, as_of)), 0)
FROM wanted w
LEFT JOIN commit_measures m ON m.repo_url = w.repo_url AND m.as_of = w.as_of
