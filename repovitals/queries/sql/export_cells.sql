-- Every cell of every export, as text.
FROM (SELECT 'train_repos' AS table_name, COLUMNS(*)::VARCHAR FROM train_repos)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
UNION ALL FROM (SELECT 'test_repos' AS table_name, COLUMNS(*)::VARCHAR FROM test_repos)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
UNION ALL FROM (SELECT 'repo_meta' AS table_name, COLUMNS(*)::VARCHAR FROM repo_meta)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
UNION ALL FROM (SELECT 'commits' AS table_name, COLUMNS(*)::VARCHAR FROM commits)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
UNION ALL FROM (SELECT 'issues' AS table_name, COLUMNS(*)::VARCHAR FROM issues)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
UNION ALL FROM (SELECT 'pulls' AS table_name, COLUMNS(*)::VARCHAR FROM pulls)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
UNION ALL
FROM (SELECT 'submission_template' AS table_name, COLUMNS(*)::VARCHAR FROM submission_template)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
