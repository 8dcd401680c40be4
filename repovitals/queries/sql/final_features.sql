-- uses: listed, true_list_counts, decode_star_lists, commit_features
WITH recent AS (SELECT repo_id, count(*) AS n FROM decode_star_lists WHERE is_recent GROUP BY ALL)
SELECT
    split,
    repo_id,
    n_stars,
    CASE WHEN star_count IS NOT NULL THEN coalesce(recent.n, 0) END AS n_recent_stars,
    n_files,
    n_files / n_stars AS star_file_ratio,
    n_files / n_commits AS file_par_commit,
    n_stars / n_commits AS star_par_commit,
    author_timezonedelta / n_commits AS author_timezonedelta_ave,
    nullif(count(owner) OVER (PARTITION BY owner), 0) AS owner_cnt,
    contains(files, '''Dockerfile''') AS has_dockerfile,
    len(string_split(files, '''.github/ISSUE_TEMPLATE')) - 1 AS has_issue_template
FROM listed
JOIN commit_features USING (split, repo_id)
LEFT JOIN repo_meta USING (repo_id)
LEFT JOIN true_list_counts USING (repo_id)
LEFT JOIN recent USING (repo_id)
