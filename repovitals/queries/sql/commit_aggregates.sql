-- uses: commit_measures
SELECT * EXCLUDE (as_of) FROM commit_measures WHERE as_of IS NULL
