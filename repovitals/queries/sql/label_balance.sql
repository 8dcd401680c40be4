SELECT
    active,
    count(*) AS n_repos,
    count(*) / sum(count(*)) OVER () AS share,
    (row_number() OVER (ORDER BY count(*) DESC, active))::INTEGER AS place
FROM train_repos
GROUP BY active
