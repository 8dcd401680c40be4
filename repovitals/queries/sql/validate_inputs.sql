-- For exports that are not empty.
-- uses: export_cells, table_shapes, typed_commits, typed_issues, true_list_counts
WITH failures(table_name, column_name, check_name, n_failed) AS (
    SELECT table_name, column_name, 'null', count(*) - count(value)
    FROM export_cells
    GROUP BY table_name, column_name
    UNION ALL
    SELECT table_name, column_name, 'repeated', count(*) - count(DISTINCT value)
    FROM export_cells
    WHERE column_name IN ('commit_sha', 'issue_id', 'pull_id')
        OR column_name = 'repo_id' AND table_name NOT IN ('issues', 'pulls')
    GROUP BY table_name, column_name
    UNION ALL
    SELECT 'commits', 'author_date', 'unreadable', count(author_date) - count(author_time)
    FROM typed_commits
    UNION ALL
    SELECT 'commits', 'parent', 'unreadable', count(parent) - count(parents) FROM typed_commits
    UNION ALL
    SELECT 'commits', 'repo_names', 'unreadable', count(repo_names) - count(names)
    FROM typed_commits
    UNION ALL
    SELECT 'issues', 'closed_at', 'unreadable', count(closed_at) - count(closed_time)
    FROM typed_issues
    UNION ALL
    SELECT 'repo_meta', 'stars', 'unreadable', count(n_stars) - count(star_count)
    FROM true_list_counts
    UNION ALL
    SELECT 'repo_meta', 'files', 'unreadable', count(n_files) - count(file_count)
    FROM true_list_counts
    UNION ALL
    SELECT 'test_repos', 'repo_id', 'in_train', count(*)
    FROM test_repos SEMI JOIN train_repos USING (repo_id)
    UNION ALL
    SELECT 'test_repos', 'repo_id', 'unmatched', count(*)
    FROM test_repos ANTI JOIN submission_template USING (repo_id)
    UNION ALL
    SELECT 'submission_template', 'repo_id', 'unmatched', count(*)
    FROM submission_template ANTI JOIN test_repos USING (repo_id)
)
SELECT table_name, column_name, check_name, n_rows, n_failed
FROM failures
JOIN table_shapes USING (table_name)
