"""Activity and authorship features from the commit log, by far the largest input.

The log is scanned once. Each commit is projected to a few narrow columns before it is exploded
by repository, so messages and arrays are never shuffled. Two aggregations follow, by repository
and author and then by repository, and both use map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repovitals.features.names import COMMIT_FEATURES
from repovitals.functions.lists import STRING_LIST
from repovitals.functions.times import Recency, utc_midnight, plain_time
from repovitals.operators.bloom import apply_bloom_filter
from repovitals.operators.columns import fill_nulls_with_zero
from repovitals.operators.ordering import top_k
from repovitals.operators.skew import find_hot_keys, skew_join
from repovitals.session import is_broadcastable

AUTHOR_GROUP_KEYS = ("repo_url", "author_name")

# Aggregate function used to merge the partial totals of each metric.
_MERGE_AGGREGATES = {
    "n_commits": "sum",
    "last_commit_date": "max",
    "len_commit_messages": "sum",
    "n_recent_commits": "sum",
    "n_max_repocnt": "max",
    "author_timezonedelta": "sum",
    "n_merge": "sum",
}


def project_commits(commits: DataFrame) -> DataFrame:
    """Parse each commit's timestamp and repositories, and reduce its message and parents to sizes.

    A null or malformed timestamp or repository list becomes null; a null or malformed parent list
    is treated as empty. Accepts either a raw export or an already loaded log.
    """
    if "author_date" in commits.columns:
        n_parents = F.array_size(STRING_LIST.decode("parent"))
        columns = {
            "author_time": plain_time(F.col("author_date")),
            "repo_names": STRING_LIST.decode("repo_names"),
            # Short-circuit: few parent lists contain a comma, and the rest need no parsing.
            "is_merge": F.expr("contains(parent, ',')") & (n_parents > 1),
        }
    else:
        n_parents = F.array_size("parent")
        columns = {"is_merge": n_parents > 1}
    parsed_df = commits.withColumns({**columns, "n_parents": n_parents})
    return parsed_df.selectExpr(
        "commit_sha",
        "author_name",
        "author_time",
        "author_timezonedelta",
        "repo_names",
        "array_size(repo_names) AS n_repos",
        "coalesce(n_parents, 0) AS n_parents",
        "coalesce(is_merge, false) AS is_merge",
        "coalesce(length(message), 0) AS message_len",
    )


def commit_links(commits: DataFrame) -> DataFrame:
    """Explode commits with a valid timestamp into one narrow row per repository list entry.

    Duplicate rows and list entries are preserved.
    """
    # Drop null timestamps here rather than in a filter, which would make Spark parse each twice.
    repo_url = F.expr("explode(if(author_time IS NULL, NULL, repo_names))")
    return project_commits(commits).withColumn("repo_url", repo_url).drop("repo_names")


def join_commit_links(
    commits: DataFrame, columns: Sequence[str], repos: DataFrame
) -> DataFrame:
    """Inner join the given columns of :func:`commit_links` to ``repos`` on ``repo_url``."""
    links = commit_links(commits).select("repo_url", *columns)
    hot_keys = (
        {}
        if is_broadcastable(repos)
        else find_hot_keys(commits, "repo_url", commit_links)
    )
    return skew_join(links, repos, "repo_url", "inner", hot_keys)


def commit_totals(
    commits: DataFrame,
    keys: Sequence[str] = ("repo_url",),
    recency: Recency = Recency(),
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the seven author-independent metrics by ``keys`` in a single shuffle.

    If ``wanted`` is given, a Bloom filter on its ``repo_url`` drops nearly all other repositories
    before the shuffle. False positives remain in the result, with correct metrics.
    """
    links = commit_links(commits)
    if wanted is not None:
        links = apply_bloom_filter(links, wanted, "repo_url")
    return links.groupBy(*keys).agg(*_commit_total_exprs(recency))


def merge_totals_exprs() -> list[Column]:
    """Return the aggregate expressions that merge rows of :func:`commit_totals`."""
    return [
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, agg_func in _MERGE_AGGREGATES.items()
    ]


def rollup_author_totals(
    author_totals: DataFrame, keys: Sequence[str] = ("repo_url",), **extra_aggs: Column
) -> DataFrame:
    """Roll up per-author :func:`commit_totals` to the ten commit features, plus ``extra_aggs``.

    A null author name counts as one author. The top two authors are found without collecting all
    of a repository's authors. Only their distinct commit counts are needed, and that set is small:
    k distinct counts require at least k(k + 1) / 2 commits. The top count is used twice on a tie,
    that is, when the first and last author with that count differ.
    """
    repo_totals = author_totals.groupBy(*keys).agg(
        *merge_totals_exprs(),
        F.expr("count(*) AS n_commit_members"),
        F.expr("sort_array(collect_set(n_commits), false) AS counts"),
        F.expr("min(struct(-n_commits, author_name)).author_name AS first_leader"),
        F.expr("max(struct(n_commits, author_name)).author_name AS last_leader"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    second_count = (
        "if(first_leader <=> last_leader, coalesce(get(counts, 1), 0), counts[0])"
    )
    author_ratios = {
        "first_author_ratio": F.expr("counts[0] / n_commits"),
        "first_or_second_author_ratio": F.expr(
            f"(counts[0] + {second_count}) / n_commits"
        ),
    }
    return repo_totals.withColumns(author_ratios).select(
        *keys, *COMMIT_FEATURES, *extra_aggs
    )


def commit_aggregates(
    commits: DataFrame, recency: Recency = Recency(), wanted: DataFrame | None = None
) -> DataFrame:
    """Compute the ten commit features for every ``repo_url``, or at least those in ``wanted``."""
    return rollup_author_totals(
        commit_totals(commits, AUTHOR_GROUP_KEYS, recency, wanted)
    )


def with_commit_metrics(
    repos: DataFrame,
    metrics: DataFrame,
    hot_keys: Mapping[str | None, int] | None = None,
) -> DataFrame:
    """Left join ``metrics`` on ``repo_url``, filling in zeros for unmatched repositories.

    Pass the ``hot_keys`` of ``repos``, if known, to skip skew detection.
    """
    metric_cols = [name for name in metrics.columns if name != "repo_url"]
    return fill_nulls_with_zero(
        skew_join(repos, metrics, "repo_url", hot=hot_keys), metric_cols
    )


def with_commit_features_as_of(
    repos: DataFrame,
    commits: DataFrame,
    dates: Sequence[date],
    recent_days: int = Recency.days,
) -> DataFrame:
    """Add point-in-time commit features, returning one row per repository and ``as_of`` date.

    Commits after midnight UTC at the start of that date are excluded, so the rows can be used for
    backtesting.
    """
    snapshots = [
        F.struct(
            F.lit(day).alias("as_of"),
            *_commit_total_exprs(Recency(day, recent_days), until=day),
        )
        for day in dates
    ]
    # Aggregate all dates in one pass, and explode them into rows only after the aggregation.
    wide_df = (
        commit_links(commits)
        .groupBy(*AUTHOR_GROUP_KEYS)
        .agg(F.array(*snapshots).alias("snapshots"))
    )
    author_totals = wide_df.select(
        *AUTHOR_GROUP_KEYS, F.inline_outer("snapshots")
    ).filter("n_commits > 0")
    keys = ("repo_url", "as_of")
    repo_dates = repos.withColumn("as_of", F.explode(F.lit(list(dates))))
    return fill_nulls_with_zero(
        skew_join(repo_dates, rollup_author_totals(author_totals, keys), keys),
        COMMIT_FEATURES,
    )


def top_authors(commits: DataFrame, k: int = 2) -> DataFrame:
    """Return each repository's top ``k`` authors with commit count and share; break ties by name."""
    author_totals = commit_totals(commits, AUTHOR_GROUP_KEYS)
    repo_totals = author_totals.groupBy("repo_url").agg(
        F.expr("sum(n_commits) AS total")
    )
    ranked_authors = top_k(
        author_totals, ["repo_url"], [F.desc("n_commits"), F.asc("author_name")], k
    )
    return ranked_authors.join(repo_totals, "repo_url").selectExpr(
        "repo_url", "place", "author_name", "n_commits", "n_commits / total AS share"
    )


def _commit_total_exprs(recency: Recency, until: date | None = None) -> list[Column]:
    """Return the seven mergeable aggregates, optionally cut off at the start of ``until`` (UTC)."""
    epoch_seconds = "double(author_time)"
    cutoff_filter = (
        f" FILTER (WHERE {epoch_seconds} <= {utc_midnight(until).timestamp()}D)"
        if until
        else ""
    )
    aggregates = {
        "n_commits": "count(*)",
        "last_commit_date": f"max(greatest({epoch_seconds}, 0))",
        "len_commit_messages": "sum(message_len)",
        "n_recent_commits": f"count_if({epoch_seconds} > {utc_midnight(recency.start).timestamp()}D)",
        "n_max_repocnt": "max(bigint(n_repos))",
        "author_timezonedelta": "sum(author_timezonedelta)",
        "n_merge": "count_if(is_merge)",
    }
    return [
        F.expr(f"coalesce({sql}{cutoff_filter}, 0) AS {name}")
        for name, sql in aggregates.items()
    ]
