SELECT 'train_repos' AS table_name, count(*) AS n_rows, 4 AS n_columns FROM train_repos
UNION ALL SELECT 'test_repos', count(*), 3 FROM test_repos
UNION ALL SELECT 'repo_meta', count(*), 3 FROM repo_meta
UNION ALL SELECT 'commits', count(*), 7 FROM commits
UNION ALL SELECT 'issues', count(*), 5 FROM issues
UNION ALL SELECT 'pulls', count(*), 3 FROM pulls
UNION ALL SELECT 'submission_template', count(*), 2 FROM submission_template
