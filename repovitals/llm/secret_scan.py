"""Credential detection and redaction, with a random forest to filter out false positives.

A permissive regex extracts candidates: long tokens, and values assigned to a name. Most of these
are checksums, identifiers, placeholders or long words. A forest trained on reviewed findings
separates them from real secrets. It is compiled to one SQL expression, so a scan is a single pass
in the JVM without a shuffle.

1. :func:`find_candidates` lists candidates for review.
2. :meth:`SecretClassifier.fit` trains on the candidates that have an ``is_secret`` label.
3. :func:`scan_secrets` applies the classifier to any corpus.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repovitals.functions.arrays import let
from repovitals.llm.columns import replace_matches, sanitized_text, with_rewritten_text
from repovitals.llm.sampling import bounded_sample
from repovitals.model.trees import TreeNode, read_trees
from repovitals.sources.storage import materialize_with_counts

CANDIDATE_PATTERN = "(?<![A-Za-z0-9+/_-])(?:{})".format(
    "|".join(
        [
            r"""(?<=[=:] ?["'])[^\s"']{8,}+(?=["'])""",
            r"""(?<=[=:] ?)(?!//)[^\s"',;:=&@]{8,}+={0,2}""",
            r"[A-Za-z0-9+/_-]{20,}+={0,2}",
        ]
    )
)
REDACTED = "[SECRET]"
MAX_FINDINGS = 100_000

# Feature patterns, matched against a candidate's context, the candidate itself and its file path.
_CREDENTIAL_WORDS = "key|token|secret|passw|pwd|auth|bearer|credential"
_IDENTIFIER_WORDS = "commit|hash|sha|md5|digest|checksum|etag|uuid|revision|integrity"
_PLACEHOLDER_WORDS = r"example|sample|dummy|placeholder|change_?me|your|xxxx|[<$][{a-z]"
_ISSUER_PREFIXES = "^(?:AKIA|ASIA|AIza|gh[opsur]_|glpat-|xox[abprs]-|sk[-_]|eyJ)"
_PATH_WORDS = (
    "test|spec|fixture|example|sample|doc",
    r"\.env|conf|setting|secret",
    "lock|vendor",
)

_CONTEXT_CHARS = 64
_WORD_LETTERS = (3, 12)


@dataclass(frozen=True)
class SecretClassifier:
    """A random forest stored as SQL over the feature array ``x``, with a common-word dictionary.

    Both fields hold plain strings, so the output of ``dataclasses.asdict`` is JSON-serialisable.
    """

    trees: Sequence[str]
    dictionary: Sequence[str]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str],
        trees: int = 32,
        max_depth: int = 9,
        max_findings: int = MAX_FINDINGS,
    ) -> SecretClassifier:
        """Train on rows from :func:`find_candidates` labelled with a boolean ``is_secret``.

        Uses at most ``max_findings`` rows, sampled by hash. Rows without a label or a candidate
        are dropped. If there are no negative examples, every candidate is classified as a secret.
        Trees with an empty bootstrap sample are excluded from the ensemble.
        """
        text_cols = [
            sanitized_text(name) for name in ("candidate", "before", "after", "path")
        ]
        labelled = findings.filter("is_secret IS NOT NULL AND candidate != ''")
        sample = bounded_sample(labelled, F.xxhash64(*text_cols), max_findings)
        examples = sample.select(
            F.col("is_secret").cast("double").alias("label"),
            _features(*text_cols, dictionary).alias("x"),
        )
        examples, counts = materialize_with_counts(
            examples, examples="true", secrets="label = 1"
        )
        if counts["secrets"] == counts["examples"]:
            return cls(["1D"], list(dictionary))

        # Bagging samples by row position, so fix the partitioning and order for reproducibility.
        train_df = (
            examples.repartition(4, "x").sortWithinPartitions("x", "label").coalesce(4)
        )
        estimator = RandomForestClassifier(numTrees=trees, maxDepth=max_depth, seed=0)
        forest = estimator.fit(train_df.withColumn("features", array_to_vector("x")))
        fitted_trees = read_trees(findings.sparkSession, forest)
        tree_exprs = [
            _tree_to_sql(tree) for tree in fitted_trees if sum(tree.statistics)
        ]
        return cls(
            tree_exprs or [f"{counts['secrets'] / counts['examples']}D"],
            list(dictionary),
        )

    def score(
        self, candidate: Column, before: Column, after: Column, path: Column
    ) -> Column:
        """Return the probability that a candidate in this context is a secret, averaged over trees."""
        features = _features(candidate, before, after, path, self.dictionary)
        return _apply_sql_lambda(
            f"x -> ({' + '.join(self.trees)}) / {len(self.trees)}", features
        )


def get_common_words(docs: DataFrame, size: int = 2000) -> list[str]:
    """Return the ``size`` most frequent words of 3 to 12 ASCII letters in the corpus.

    The result is the dictionary for one feature: the fraction of a candidate covered by common
    words. A much larger dictionary would contain enough short words to cover random tokens too.
    Ties are broken alphabetically.
    """
    pattern = F.lit("(?<![A-Za-z0-9])[A-Za-z]{%d,%d}+(?![A-Za-z0-9])" % _WORD_LETTERS)
    words = docs.select(
        F.explode(F.regexp_extract_all(sanitized_text(), pattern, 0)).alias("word")
    )
    counts = words.groupBy(F.lower("word").alias("word")).count()
    return [row.word for row in counts.orderBy(F.desc("count"), "word").take(size)]


def find_candidates(docs: DataFrame, path_col: str | None = None) -> DataFrame:
    """Return one row per candidate, keeping all document columns except ``text``.

    Adds ``candidate``, its context ``before`` and ``after``, and ``path``, which is copied from
    ``path_col`` or empty if none is given. A null path becomes an empty string, null or empty
    text produces no rows, and duplicate input rows produce duplicate candidates.
    """

    def extract_with_context(gaps: Column) -> Column:
        def add_context(candidate: Column, index: Column) -> Column:
            before = F.right(F.get(gaps, index), F.lit(_CONTEXT_CHARS)).alias("before")
            after = F.left(F.get(gaps, index + 1), F.lit(_CONTEXT_CHARS)).alias("after")
            return F.struct(candidate.alias("candidate"), before, after)

        return F.transform(
            F.regexp_extract_all(sanitized_text(), F.lit(CANDIDATE_PATTERN), 0),
            add_context,
        )

    exploded = docs.withColumn(
        "text",
        F.explode(
            let(F.split(sanitized_text(), CANDIDATE_PATTERN), extract_with_context)
        ),
    )
    columns = {name: F.col("text")[name] for name in ("candidate", "before", "after")}
    return exploded.withColumns({**columns, "path": _path_column(path_col)}).drop(
        "text"
    )


def scan_secrets(
    docs: DataFrame,
    classifier: SecretClassifier,
    path_col: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each candidate in ``text`` that scores at least ``threshold`` with :data:`REDACTED`.

    ``path_col`` names the column holding the document's source path. Adds ``n_candidates``,
    ``n_findings`` and ``findings``, which holds each secret's ``score`` and character span
    ``[start, end)`` in the original text.

    Null text stays null and, like empty text, has no findings. A null path is treated as empty.
    Rows are processed independently, so duplicate rows get the same result.
    """

    def build_result(score: Column) -> Column:
        replacement = F.when(score >= threshold, REDACTED).alias("replacement")
        return F.struct(replacement, score.alias("score"))

    def evaluate_candidate(candidate: Column, before: Column, after: Column) -> Column:
        return let(
            classifier.score(candidate, before, after, _path_column(path_col)),
            build_result,
        )

    return with_rewritten_text(
        docs,
        replace_matches(
            sanitized_text(), CANDIDATE_PATTERN, evaluate_candidate, "score"
        ),
    )


def _path_column(name: str | None) -> Column:
    return F.lit("") if name is None else sanitized_text(name)


def _features(
    candidate: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    def match_rate(pattern: str) -> Column:
        return F.regexp_count(candidate, F.lit(pattern)) / F.length(candidate)

    before = F.lower(F.right(before, F.lit(_CONTEXT_CHARS)))
    after = F.lower(F.left(after, F.lit(_CONTEXT_CHARS)))
    last_word = F.regexp_extract(before, r"[a-z]++[^a-z\n]*+\z", 0)
    words_before = F.regexp_extract(before, r"(?:[a-z]++[^a-z\n]*+){1,3}\z", 0)
    words_after = F.regexp_extract(after, r"\A(?:[^a-z\n]*+[a-z]++){1,3}", 0)
    features = [
        F.length(candidate),
        match_rate(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        match_rate(r"[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_rate(r"[A-Za-z\d](?=[^A-Za-z\d])"),
        match_rate(r"\d(?=\d)"),
        match_rate(r"(.)(?=\1)"),
        _count_dictionary_chars(candidate, dictionary) / F.length(candidate),
        candidate.rlike(_ISSUER_PREFIXES),
        F.lower(candidate).rlike(_PLACEHOLDER_WORDS),
        before.rlike(r"""[=:] ?["']?\z"""),
        after.startswith("@"),
        last_word.rlike(_CREDENTIAL_WORDS),
        words_before.rlike(_CREDENTIAL_WORDS),
        words_before.rlike(_IDENTIFIER_WORDS),
        F.concat(words_before, words_after).rlike(_PLACEHOLDER_WORDS),
        *(F.lower(path).rlike(pattern) for pattern in _PATH_WORDS),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _count_dictionary_chars(candidate: Column, dictionary: Sequence[str]) -> Column:
    """Count the characters of a candidate that are covered by at least one dictionary word."""
    valid_words = filter(
        re.compile("[a-z]{%d,%d}" % _WORD_LETTERS).fullmatch, map(str.lower, dictionary)
    )
    words_sql = ", ".join(f"'{word}'" for word in valid_words) or "NULL"
    longest_word_sql = f"""letters -> coalesce(array_max(filter(sequence{_WORD_LETTERS},
        n -> n <= length(letters) AND left(letters, n) IN ({words_sql}))), 0)"""
    lookaheads = F.regexp_extract_all(
        F.lower(candidate), F.lit("(?=([a-z]{0,%d}))" % _WORD_LETTERS[1])
    )

    def update_coverage(acc: Column, word_length: Column) -> Column:
        remaining = F.greatest(acc[0] - 1, word_length)
        return F.array(remaining, acc[1] + (remaining > 0).cast("int"))

    word_lengths = F.call_function("transform", lookaheads, F.expr(longest_word_sql))
    return F.aggregate(word_lengths, F.lit([0, 0]), update_coverage)[1]


def _apply_sql_lambda(lambda_sql: str, value: Column) -> Column:
    return F.call_function("transform", F.array(value), F.expr(lambda_sql))[0]


def _tree_to_sql(node: TreeNode) -> str:
    if not node.children:
        return f"{sum(node.statistics[1:]) / (sum(node.statistics) or 1)}D"
    left, right = map(_tree_to_sql, node.children)
    return f"if(x[{node.feature}] <= {node.threshold}D, {left}, {right})"
