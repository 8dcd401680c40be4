-- uses: listed, commit_aggregates
SELECT split, repo_id, l.repo_url, coalesce(COLUMNS(a.* EXCLUDE (repo_url)), 0)
FROM listed l
LEFT JOIN commit_aggregates a ON a.repo_url = l.repo_url
