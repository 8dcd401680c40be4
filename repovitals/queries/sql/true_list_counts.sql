-- uses: record_entries, comma_counts
WITH sizes AS (SELECT repo_id, source, count(entry_no) AS n FROM record_entries GROUP BY ALL)
SELECT c.repo_id, s.n AS star_count, f.n AS file_count, n_stars, n_files
FROM comma_counts c
LEFT JOIN sizes s ON s.repo_id = c.repo_id AND s.source = 'stars'
LEFT JOIN sizes f ON f.repo_id = c.repo_id AND f.source = 'files'
