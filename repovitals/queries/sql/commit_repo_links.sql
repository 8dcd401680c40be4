-- uses: commit_entries
SELECT * EXCLUDE (author_timezonedelta) FROM commit_entries
