-- Walks forward from the oldest commits, so a commit in or after a cycle is never reached.
-- uses: typed_commits
WITH RECURSIVE links AS (
    SELECT commit_sha, min(parents[1]) AS first_parent FROM typed_commits GROUP BY commit_sha
),
reached AS (
    SELECT
        commit_sha,
        commit_sha AS oldest_sha,
        0::BIGINT AS depth,
        first_parent IS NOT NULL AS has_gap
    FROM links
    WHERE first_parent IS NULL OR first_parent NOT IN (SELECT commit_sha FROM links)
    UNION ALL
    SELECT links.commit_sha, oldest_sha, depth + 1, has_gap
    FROM reached
    JOIN links ON first_parent = reached.commit_sha
)
SELECT commit_sha, oldest_sha, depth, has_gap FROM links LEFT JOIN reached USING (commit_sha)
