-- The commas in each repository's raw lists.
SELECT
    repo_id,
    len(string_split(stars, ',')) - 1 AS n_stars,
    len(string_split(files, ',')) - 1 AS n_files
FROM repo_meta
