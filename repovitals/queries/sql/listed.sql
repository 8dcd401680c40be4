-- The train and test repositories with their full names.
SELECT 'train' AS split, *, owner || '/' || repo AS repo_url FROM train_repos
UNION ALL BY NAME
SELECT 'test' AS split, *, owner || '/' || repo AS repo_url FROM test_repos
