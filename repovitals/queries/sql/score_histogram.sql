-- uses: baseline_scores
WITH ranges AS (
    SELECT
        split,
        if(split = 'train', 20, 30) AS n,
        min(pred) - if(min(pred) = max(pred), 0.5, 0) AS a,
        max(pred) + if(min(pred) = max(pred), 0.5, 0) AS b
    FROM baseline_scores
    GROUP BY split
),
bins AS (SELECT *, unnest(range(n))::INTEGER AS bin_no FROM ranges)
SELECT
    split,
    bin_no,
    a + (b - a) * bin_no / n AS lo,
    a + (b - a) * (bin_no + 1) / n AS hi,
    count(*) FILTER (bin_no = least(floor(n * (pred - a) / (b - a) + 1e-9), n - 1)) AS n_repos
FROM bins
JOIN baseline_scores USING (split)
GROUP BY ALL
