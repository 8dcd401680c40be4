-- uses: repo_events
WITH months AS (
    SELECT
        split,
        repo_id,
        date_trunc('month', instant)::DATE AS month_start,
        count(*) FILTER (kind = 'commit') AS commit_count,
        count(*) FILTER (kind = 'star') AS star_count,
        count(*) FILTER (kind = 'closing') AS closed_issue_count
    FROM repo_events
    GROUP BY ALL
)
SELECT
    *,
    (date_diff('month', lag(month_start) OVER history, month_start) - 1)::INTEGER AS idle_months
FROM months
WINDOW history AS (PARTITION BY split, repo_id ORDER BY month_start)
