-- uses: listed
SELECT split, repo_id, count(issue_id) AS n_issues, ln(nullif(count(issue_id), 0)) AS n_issues_log
FROM listed
LEFT JOIN issues USING (repo_id)
GROUP BY split, repo_id
