-- Every dated commit, star and closing of an issue, for each listed repository that it belongs to.
-- uses: listed, commit_entries, decode_star_lists, typed_issues
SELECT split, repo_id, 'commit' AS kind, author_time AS instant, [author_name] AS author
FROM listed JOIN commit_entries USING (repo_url)
UNION ALL
SELECT split, repo_id, 'star', starred_at, NULL
FROM listed JOIN decode_star_lists USING (repo_id)
WHERE starred_at IS NOT NULL
UNION ALL
SELECT split, repo_id, 'closing', closed_time, NULL
FROM listed JOIN typed_issues USING (repo_id)
WHERE closed_time IS NOT NULL AND NOT is_open
