-- Each listed repository's last commit time, and the baseline's prediction from it.
-- uses: listed, commit_entries
SELECT
    split,
    repo_id,
    active,
    greatest(epoch(max(author_time)), 0) AS latest,
    7776000 / (7776000 + greatest(1640995200 - latest, 0)) AS pred
FROM listed
LEFT JOIN commit_entries USING (repo_url)
GROUP BY split, repo_id, active
