-- uses: listed, record_entries
WITH sizes AS (
    SELECT
        repo_id,
        coalesce(first(size ORDER BY entry_no) FILTER (name = 'README.md'), 0) AS readme,
        coalesce(sum(size), 0)::BIGINT AS total
    FROM record_entries
    WHERE source = 'files'
    GROUP BY repo_id
)
SELECT
    split,
    repo_id,
    repo_url,
    coalesce(readme, 0) AS readme_size,
    coalesce(total, 0) AS file_size,
    count(readme) OVER (PARTITION BY readme) AS readme_size_cnt
FROM listed
LEFT JOIN sizes USING (repo_id)
