-- uses: listed, comma_counts
WITH points AS (
    UNPIVOT (SELECT split, n_stars, n_files FROM listed JOIN comma_counts USING (repo_id))
    ON n_stars, n_files INTO NAME feature VALUE v
),
ranges AS (SELECT feature, split, min(v) AS a, max(v) AS b FROM points GROUP BY ALL),
bins AS (SELECT *, unnest(range(50))::INTEGER AS bin_no, (a = b)::DOUBLE AS flat FROM ranges)
SELECT
    feature,
    split,
    bin_no,
    a - flat / 2 + (b - a + flat) * bin_no / 50 AS lo,
    a - flat / 2 + (b - a + flat) * (bin_no + 1) / 50 AS hi,
    count(*) FILTER (bin_no = if(a = b, 25, least((v - a) * 50 // (b - a), 49))) AS n_repos
FROM bins
JOIN points USING (feature, split)
GROUP BY ALL
