-- uses: baseline_scores
SELECT
    count(*) AS n_repos,
    avg(-ln(greatest(if(active, pred, 1 - pred), 1e-15))) AS log_loss,
    avg(((pred > 0.5) != active)::DOUBLE) AS error_rate,
    avg(((pred > 0.5) = active)::DOUBLE) AS accuracy
FROM baseline_scores
WHERE split = 'train'
