-- uses: baseline_scores
SELECT cell.active, cell.predicted, count(repo_id) AS n_repos
FROM (VALUES (false, false), (false, true), (true, false), (true, true)) cell(active, predicted)
LEFT JOIN baseline_scores s ON s.active = cell.active AND (pred > 0.5) = predicted
GROUP BY ALL
