-- uses: listed, commit_entries
WITH owners AS (
    SELECT
        owner,
        count(*) AS owner_cnt,
        count(*) FILTER (split = 'train') AS n_train,
        count(*) FILTER (active) AS n_active
    FROM listed
    WHERE owner IS NOT NULL
    GROUP BY owner
),
history AS (
    SELECT
        owner,
        count(DISTINCT commit_sha) AS n_distinct_commits,
        count(DISTINCT [author_name]) AS n_authors,
        greatest(epoch(max(author_time)), 0) AS last_commit_date
    FROM listed
    JOIN commit_entries USING (repo_url)
    GROUP BY owner
),
ids AS (SELECT DISTINCT owner, repo_id FROM listed)
SELECT owner, coalesce(COLUMNS(* EXCLUDE (owner)), 0)
FROM owners
LEFT JOIN history USING (owner)
LEFT JOIN (SELECT owner, count(*) AS n_issues FROM ids JOIN issues USING (repo_id) GROUP BY ALL)
    USING (owner)
LEFT JOIN (SELECT owner, count(*) AS n_pulls FROM ids JOIN pulls USING (repo_id) GROUP BY ALL)
    USING (owner)
