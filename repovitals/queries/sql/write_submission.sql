-- uses: baseline_scores
SELECT t.repo_id, s.pred
FROM submission_template t
LEFT JOIN baseline_scores s ON s.repo_id = t.repo_id AND split = 'test'
