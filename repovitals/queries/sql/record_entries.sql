-- The entries of every readable record list, and one row with a null entry_no for each such list.
-- uses: record_fields
SELECT
    repo_id,
    source,
    entry_no,
    max(value) FILTER (field = 'created_at') AS created_at,
    max(value) FILTER (field = 'name') AS name,
    try_cast(max(value) FILTER (field = 'size') AS BIGINT) AS size
FROM record_fields
ANTI JOIN (
    SELECT repo_id, source
    FROM record_fields
    WHERE source || '.' || field IN ('stars.created_at', 'files.name') AND kind NOT IN ('§', 'None')
        OR source || '.' || field = 'files.size' AND kind NOT IN ('#', 'None')
) USING (repo_id, source)
GROUP BY ALL
