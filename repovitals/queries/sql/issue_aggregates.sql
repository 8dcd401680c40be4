-- uses: typed_issues
SELECT
    repo_id,
    count(*) AS n_issues,
    count(*) FILTER (is_open) AS n_open_issues,
    greatest(epoch_us(max(closed_time) FILTER (NOT is_open)) / 1e6, 0) AS latest_closed_issue,
    coalesce(sum(length(body)), 0)::BIGINT AS issue_message_len
FROM typed_issues
GROUP BY repo_id
