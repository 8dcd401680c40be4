-- uses: commit_features
WITH points AS (
    SELECT unnest(['all', if(active, 'active', 'inactive')]) AS cohort, n_merge AS v
    FROM commit_features
    JOIN train_repos USING (repo_id)
    WHERE split = 'train'
),
ranges AS (SELECT cohort, min(v) AS a, max(v) AS b FROM points GROUP BY ALL),
bins AS (SELECT *, unnest(range(500))::INTEGER AS bin_no, (a = b)::DOUBLE AS flat FROM ranges)
SELECT
    cohort,
    bin_no,
    a - flat / 2 + (b - a + flat) * bin_no / 500 AS lo,
    a - flat / 2 + (b - a + flat) * (bin_no + 1) / 500 AS hi,
    count(*) FILTER (bin_no = if(a = b, 250, least((v - a) * 500 // (b - a), 499))) AS n_repos
FROM bins
JOIN points USING (cohort)
GROUP BY ALL
