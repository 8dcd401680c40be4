"""Feature column names, grouped by data source and by model."""

KEY_COLUMNS = ("split", "repo_id")

FILE_FEATURES = ("readme_size", "file_size", "readme_size_cnt")
COMMIT_FEATURES = (
    "n_commits",
    "last_commit_date",
    "n_commit_members",
    "first_author_ratio",
    "first_or_second_author_ratio",
    "len_commit_messages",
    "n_recent_commits",
    "n_max_repocnt",
    "author_timezonedelta",
    "n_merge",
)
ISSUE_FEATURES = (
    "n_issues",
    "n_open_issues",
    "latest_closed_issue",
    "issue_open_ratio",
    "issue_message_len",
    "ave_issue_body_len",
)
PULL_FEATURES = ("n_pulls", "n_open_pulls", "pull_open_ratio")

# The features above default to 0. These are never imputed and may be null, NaN or infinite.
FINAL_FEATURES = (
    "n_stars",
    "n_recent_stars",
    "n_files",
    "star_file_ratio",
    "file_par_commit",
    "star_par_commit",
    "author_timezonedelta_ave",
    "owner_cnt",
    "has_dockerfile",
    "has_issue_template",
)

ALL_FEATURES = (
    FILE_FEATURES + COMMIT_FEATURES + ISSUE_FEATURES + PULL_FEATURES + FINAL_FEATURES
)
TABLE_COLUMNS = (*KEY_COLUMNS, "active", "repo_url", *ALL_FEATURES)

# Input columns of the full model, in feature vector order.
MODEL_FEATURES = (
    "n_stars",
    "n_files",
    "star_file_ratio",
    "n_commits",
    "file_par_commit",
    "last_commit_date",
    "n_commit_members",
    "n_issues",
    "n_pulls",
    "readme_size",
    "readme_size_cnt",
    "latest_closed_issue",
    "file_size",
    "issue_open_ratio",
    "pull_open_ratio",
    "len_commit_messages",
    "star_par_commit",
    "n_recent_commits",
    "issue_message_len",
    "first_author_ratio",
    "first_or_second_author_ratio",
    "owner_cnt",
    "has_dockerfile",
    "has_issue_template",
    "n_merge",
)
STARTER_FEATURES = ("n_stars", "n_files", "star_file_ratio")

# Cumulative feature sets; each adds one data source to the previous set.
_METADATA_FEATURES = (
    *STARTER_FEATURES,
    *FILE_FEATURES,
    "owner_cnt",
    "has_dockerfile",
    "has_issue_template",
)
_TRACKER_FEATURES = tuple(
    name for name in ISSUE_FEATURES + PULL_FEATURES if name in MODEL_FEATURES
)
FEATURE_SETS = {
    "starter": STARTER_FEATURES,
    "metadata": _METADATA_FEATURES,
    "trackers": _METADATA_FEATURES + _TRACKER_FEATURES,
    "all": MODEL_FEATURES,
}
