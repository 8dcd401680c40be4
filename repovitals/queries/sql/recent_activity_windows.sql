-- uses: listed, repo_events
SELECT
    w.split,
    w.repo_id,
    window_days,
    count(*) FILTER (kind = 'commit') AS commit_count,
    count(DISTINCT author) AS author_count,
    count(*) FILTER (kind = 'star') AS star_count,
    count(*) FILTER (kind = 'closing') AS closed_issue_count
FROM (SELECT split, repo_id, unnest([7, 31, 92, 365]) AS window_days FROM listed) w
LEFT JOIN repo_events e
    ON e.split = w.split AND e.repo_id = w.repo_id AND instant > DATE '2022-01-01' - window_days
GROUP BY ALL
