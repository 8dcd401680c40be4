SELECT * FROM train_repos JOIN repo_meta USING (repo_id)
