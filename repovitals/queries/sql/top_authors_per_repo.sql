-- uses: commit_entries
SELECT
    repo_url,
    (row_number() OVER (
        PARTITION BY repo_url ORDER BY count(*) DESC, author_name NULLS FIRST))::INTEGER AS place,
    author_name,
    count(*) AS n_commits,
    count(*) / sum(count(*)) OVER (PARTITION BY repo_url) AS share
FROM commit_entries
GROUP BY repo_url, author_name
QUALIFY place <= 2
