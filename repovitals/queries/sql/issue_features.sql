-- uses: listed, issue_aggregates
WITH measures AS (
    SELECT
        * EXCLUDE (issue_message_len),
        n_open_issues / n_issues AS issue_open_ratio,
        issue_message_len,
        issue_message_len / n_issues AS ave_issue_body_len
    FROM issue_aggregates
)
SELECT split, l.repo_id, coalesce(COLUMNS(m.* EXCLUDE (repo_id)), 0)
FROM listed l
LEFT JOIN measures m ON m.repo_id = l.repo_id
