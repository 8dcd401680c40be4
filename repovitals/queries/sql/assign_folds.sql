SELECT repo_id, (('0x' || md5('34:' || repo_id)[1:8])::BIGINT % 4)::INTEGER AS fold
FROM train_repos
