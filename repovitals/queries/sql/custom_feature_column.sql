-- uses: listed, record_entries
WITH largest AS (
    SELECT repo_id, coalesce(max(size), 0) AS size
    FROM record_entries
    WHERE source = 'files'
    GROUP BY repo_id
)
SELECT split, repo_id, CASE WHEN files IS NOT NULL THEN coalesce(size, -1) END AS largest_file
FROM listed
LEFT JOIN repo_meta USING (repo_id)
LEFT JOIN largest USING (repo_id)
