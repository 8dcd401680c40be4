-- uses: record_entries
SELECT repo_id, entry_no, name, size
FROM record_entries
WHERE source = 'files' AND entry_no IS NOT NULL
