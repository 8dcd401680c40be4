-- For sources that are not empty.
-- uses: listed, commit_entries
WITH records AS (
    SELECT 'repo_meta' AS source_name, repo_id AS key FROM repo_meta
    UNION ALL SELECT 'issues', repo_id FROM issues
    UNION ALL SELECT 'pulls', repo_id FROM pulls
    UNION ALL SELECT 'commits', repo_url FROM commit_entries
),
wanted AS (
    SELECT unnest(['repo_meta', 'issues', 'pulls']) AS source_name, repo_id AS key, split
    FROM listed
    UNION ALL SELECT 'commits', repo_url, split FROM listed
),
marked AS (
    SELECT
        *,
        NOT EXISTS (FROM wanted w WHERE w.source_name = r.source_name AND w.key = r.key) AS lost
    FROM records r
),
bare AS (FROM wanted ANTI JOIN records USING (source_name, key))
SELECT
    source_name,
    count(*) AS n_records,
    count(*) FILTER (lost) AS n_unmatched_records,
    count(DISTINCT key) AS n_keys,
    count(DISTINCT key) FILTER (lost) AS n_unmatched_keys,
    (SELECT count(*) FROM bare WHERE source_name = m.source_name AND split = 'train')
        AS n_train_without,
    (SELECT count(*) FROM bare WHERE source_name = m.source_name AND split = 'test')
        AS n_test_without
FROM marked m
GROUP BY source_name
