"""Features and typed tables from each repository's star and file lists.

The lists can be megabytes long, so they are reduced to scalars during the scan, before any join.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repovitals.features.names import FILE_FEATURES
from repovitals.functions.lists import record_list
from repovitals.functions.scalars import count_occurrences
from repovitals.functions.times import Recency, iso_time
from repovitals.operators.columns import fill_nulls_with_zero
from repovitals.operators.skew import with_frequency
from repovitals.sources.storage import scratch_table

STAR_LIST = record_list(created_at="string")
FILE_LIST = record_list(name="string", size="bigint")

README_FILENAME = "README.md"
# Substrings matched against the raw text. The quotes anchor them to the start or end of a path.
DOCKERFILE_MARKER = "'Dockerfile'"
ISSUE_TEMPLATE_MARKER = "'.github/ISSUE_TEMPLATE"


def file_entries(meta: DataFrame) -> DataFrame:
    """Explode each valid file list into one row per entry, with a zero-based index."""
    entries = F.posexplode(FILE_LIST.decode("files")).alias("entry_no", "file")
    return meta.select("repo_id", entries).select("repo_id", "entry_no", "file.*")


def star_events(meta: DataFrame, recency: Recency = Recency()) -> DataFrame:
    """Explode each valid star list into one row per star, keeping those with invalid timestamps."""
    entries = F.posexplode(STAR_LIST.decode("stars")).alias("entry_no", "star")
    starred_at = iso_time(F.col("star.created_at")).alias("starred_at")
    stars = meta.select("repo_id", entries).select("repo_id", "entry_no", starred_at)
    return stars.withColumn(
        "is_recent", recency.covers(F.col("starred_at")).eqNullSafe(True)
    )


def comma_counts() -> list[Column]:
    """Return ``n_stars`` and ``n_files``: the comma counts of the raw lists, even malformed ones.

    The model uses these as cheap proxies for the lengths; see :func:`list_counts` for exact ones.
    """
    return [
        count_occurrences("stars", ",").alias("n_stars"),
        count_occurrences("files", ",").alias("n_files"),
    ]


def list_counts(meta: DataFrame) -> DataFrame:
    """Return exact star and file counts (null for malformed lists) along with the comma counts."""
    return meta.select(
        "repo_id",
        F.array_size(STAR_LIST.decode("stars")).cast("bigint").alias("star_count"),
        F.array_size(FILE_LIST.decode("files")).cast("bigint").alias("file_count"),
        *comma_counts(),
    )


def recent_star_count(stars: Column, recency: Recency) -> Column:
    """Count the parsed stars within the recency window; return null for a null list."""
    # UTC offsets are under a day, so a string comparison excludes old stars without parsing them.
    lower_bound = (recency.start - timedelta(days=1)).isoformat()
    recent_stars = F.filter(
        stars["created_at"],
        lambda ts: (ts >= lower_bound) & recency.covers(iso_time(ts)),
    )
    return F.array_size(recent_stars).cast("bigint")


def with_comma_counts(repos: DataFrame, meta: DataFrame) -> DataFrame:
    """Add :func:`comma_counts`, which are null for repositories without metadata."""
    return repos.join(meta.select("repo_id", *comma_counts()), "repo_id", "left")


def with_file_features(repos: DataFrame, meta: DataFrame) -> DataFrame:
    """Add README size, total file size and the frequency of that README size in ``repos``.

    All three are 0 if the file list is missing or malformed.
    """
    return fill_nulls_with_zero(
        repos.join(_summarize_metadata(repos, meta), "repo_id", "left"), FILE_FEATURES
    )


def with_counts_and_flags(
    repos: DataFrame, meta: DataFrame, recency: Recency = Recency()
) -> DataFrame:
    """Add star and file counts and file flags (null without metadata), plus owner frequency."""
    summary = meta.select("repo_id", *_count_and_flag_exprs(recency))
    return _with_owner_count(repos).join(summary, "repo_id", "left")


def with_metadata_features(
    repos: DataFrame, meta: DataFrame, recency: Recency = Recency()
) -> DataFrame:
    """Add the columns of :func:`with_file_features` and :func:`with_counts_and_flags` in one scan."""
    summary = _summarize_metadata(repos, meta, *_count_and_flag_exprs(recency))
    return fill_nulls_with_zero(
        _with_owner_count(repos).join(summary, "repo_id", "left"), FILE_FEATURES
    )


def _with_owner_count(repos: DataFrame) -> DataFrame:
    return with_frequency(repos, "owner", "owner_cnt")


def _count_and_flag_exprs(recency: Recency) -> list[Column]:
    return [
        *comma_counts(),
        recent_star_count(STAR_LIST.decode("stars"), recency).alias("n_recent_stars"),
        F.col("files").contains(DOCKERFILE_MARKER).alias("has_dockerfile"),
        count_occurrences("files", ISSUE_TEMPLATE_MARKER).alias("has_issue_template"),
    ]


def _summarize_metadata(
    repos: DataFrame, meta: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Compute file features per metadata row (null without a valid list), plus ``extra_cols``."""
    first_readme = f"get(filter(entries, file -> file.name = '{README_FILENAME}'), 0)"
    readme_size = (
        f"CASE WHEN entries IS NOT NULL THEN coalesce({first_readme}.size, 0) END"
    )
    file_size = "aggregate(entries, 0L, (total, file) -> try_add(total, coalesce(file.size, 0)))"
    parsed_df = meta.withColumn("entries", FILE_LIST.decode("files"))
    size_cols = (
        F.expr(f"{readme_size} AS readme_size"),
        F.expr(f"{file_size} AS file_size"),
    )
    summary = scratch_table(parsed_df.select("repo_id", *size_cols, *extra_cols))
    matched_df = repos.join(summary, "repo_id")
    return with_frequency(summary, "readme_size", "readme_size_cnt", among=matched_df)
