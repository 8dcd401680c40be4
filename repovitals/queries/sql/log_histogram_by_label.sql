-- uses: feature_values
WITH points AS (
    SELECT feature, unnest(['all', if(active, 'active', 'inactive')]) AS cohort, log10(value) AS v
    FROM feature_values
    WHERE split = 'train' AND isfinite(value) AND value > 0
        AND feature IN ('n_files', 'n_stars', 'star_file_ratio', 'n_commits', 'file_par_commit')
),
ranges AS (
    SELECT
        feature,
        cohort,
        min(v) - if(min(v) = max(v), 0.5, 0) AS a,
        max(v) + if(min(v) = max(v), 0.5, 0) AS b
    FROM points
    GROUP BY ALL
),
bins AS (SELECT *, unnest(range(500))::INTEGER AS bin_no FROM ranges)
SELECT
    feature,
    cohort,
    bin_no,
    pow(10, a + (b - a) * bin_no / 500) AS lo,
    pow(10, a + (b - a) * (bin_no + 1) / 500) AS hi,
    count(*) FILTER (bin_no = least(floor(500 * (v - a) / (b - a) + 1e-9), 499)) AS n_repos
FROM bins
JOIN points USING (feature, cohort)
GROUP BY ALL
