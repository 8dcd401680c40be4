-- The ten commit measures per name on five dates and, with a null as_of, over the whole log.
-- uses: commit_entries
WITH dated AS (
    SELECT *, unnest(
        [NULL, '2021-01-01', '2021-04-01', '2021-07-01', '2021-10-01', '2022-01-01']::DATE[]
    ) AS as_of
    FROM commit_entries
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY repo_url, as_of, author_name) AS by_author
    FROM dated
    WHERE as_of IS NULL OR author_time <= as_of
),
ranked AS (
    SELECT
        *,
        dense_rank() OVER (PARTITION BY repo_url, as_of ORDER BY by_author DESC, author_name)
            AS place
    FROM counted
)
SELECT
    repo_url,
    as_of,
    count(*) AS n_commits,
    greatest(epoch(max(author_time)), 0) AS last_commit_date,
    max(place) AS n_commit_members,
    count(*) FILTER (place = 1) / count(*) AS first_author_ratio,
    count(*) FILTER (place <= 2) / count(*) AS first_or_second_author_ratio,
    sum(message_len)::BIGINT AS len_commit_messages,
    count(*) FILTER (author_time > coalesce(as_of, DATE '2022-01-01') - 31) AS n_recent_commits,
    max(n_repos)::BIGINT AS n_max_repocnt,
    coalesce(sum(author_timezonedelta), 0)::BIGINT AS author_timezonedelta,
    count(*) FILTER (n_parents > 1) AS n_merge
FROM ranked
GROUP BY repo_url, as_of
