-- uses: listed, typed_commits
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY repo_url) AS n
    FROM (SELECT DISTINCT commit_sha, unnest(names) AS repo_url FROM typed_commits)
    SEMI JOIN listed USING (repo_url)
)
SELECT
    a.repo_url AS repo_a,
    b.repo_url AS repo_b,
    count(*) AS n_shared,
    a.n AS n_a,
    b.n AS n_b,
    count(*) / (a.n + b.n - count(*)) AS similarity
FROM held a
JOIN held b ON a.commit_sha = b.commit_sha AND a.repo_url < b.repo_url
GROUP BY a.repo_url, b.repo_url, a.n, b.n
