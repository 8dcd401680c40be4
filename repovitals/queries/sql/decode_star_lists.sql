-- uses: record_entries, iso_times
SELECT
    repo_id,
    entry_no,
    instant AS starred_at,
    coalesce(instant > TIMESTAMP '2021-12-01', false) AS is_recent
FROM record_entries
LEFT JOIN iso_times ON text = created_at
WHERE source = 'stars' AND entry_no IS NOT NULL
