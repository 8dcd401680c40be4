-- One row per dated commit and entry of its repository list.
-- uses: typed_commits
SELECT
    commit_sha,
    unnest(names) AS repo_url,
    author_name,
    author_time,
    len(names)::INTEGER AS n_repos,
    coalesce(len(parents), 0)::INTEGER AS n_parents,
    coalesce(length(message), 0)::INTEGER AS message_len,
    author_timezonedelta
FROM typed_commits
WHERE author_time IS NOT NULL
