-- uses: listed, typed_commits
WITH RECURSIVE links AS (SELECT DISTINCT unnest(names) AS a, names[1] AS b FROM typed_commits),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached(repo_url, origin) AS (
    SELECT a, a FROM edges GROUP BY a HAVING a <= min(b)
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = repo_url WHERE b > origin
),
members AS (SELECT repo_url, min(origin) AS family FROM reached GROUP BY repo_url),
families AS (
    SELECT
        family,
        count(DISTINCT repo_url) AS family_size,
        count(*) FILTER (split = 'train') AS n_train,
        count(*) FILTER (split = 'test') AS n_test
    FROM members
    LEFT JOIN listed USING (repo_url)
    GROUP BY family
)
SELECT * FROM members JOIN families USING (family)
