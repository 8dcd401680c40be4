"""Pure-Python reference secret scanner that iterates over characters where Spark uses regexes."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from itertools import pairwise
from statistics import fmean

import regex

from repovitals.llm import secret_scan

_NODE_PATTERN = re.compile(r"x\[(\d+)\] <= (\S+)D|([\d.e-]+)D")
_CHAR_CLASSES = {
    **dict.fromkeys(string.ascii_lowercase, "a"),
    **dict.fromkeys(string.ascii_uppercase, "A"),
    **dict.fromkeys(string.digits, "9"),
}


def score_candidate_spans(
    text: str, path: str, classifier: secret_scan.SecretClassifier
) -> Iterator[tuple]:
    """Yield ``(start, end, score)`` for each candidate secret in the text."""
    spans = [
        match.span()
        for match in regex.finditer(secret_scan.CANDIDATE_PATTERN, text, regex.ASCII)
    ]
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    for i, (start, end) in enumerate(spans):
        before = text[boundaries[2 * i] : start][-64:]
        after = text[end : boundaries[2 * i + 3]][:64]
        features = _features(
            text[start:end], before.lower(), after.lower(), path, classifier.dictionary
        )
        yield start, end, fmean(
            _predict_tree(_NODE_PATTERN.finditer(tree), features)
            for tree in classifier.trees
        )


def _predict_tree(nodes: Iterator[re.Match], features: list[float]) -> float:
    feature_index, threshold, leaf_value = next(nodes).groups()
    if leaf_value:
        return float(leaf_value)
    left = _predict_tree(nodes, features)
    right = _predict_tree(nodes, features)
    return left if features[int(feature_index)] <= float(threshold) else right


def _features(
    candidate: str, before: str, after: str, path: str, dictionary: Sequence[str]
) -> list[float]:
    transitions = [
        "".join(pair)
        for pair in pairwise(_CHAR_CLASSES.get(char, ".") for char in candidate)
    ]
    transition_groups = ("a9 A9 9a 9A", "aA Aa", "a. A. 9.", "99")
    lower, length = candidate.lower(), len(candidate)
    spans = (range(i, i + n) for n in range(3, 13) for i in range(length - n + 1))
    covered_positions = {
        i for span in spans if lower[span.start : span.stop] in dictionary for i in span
    }
    preceding_words = re.findall("[a-z]+[^a-z]*", before.rpartition("\n")[2])
    last_word = "".join(preceding_words[-1:])
    last_three_words = "".join(preceding_words[-3:])
    next_three_words = "".join(
        re.findall("[^a-z]*[a-z]+", after.partition("\n")[0])[:3]
    )
    pattern_checks = [
        (secret_scan._ISSUER_PREFIXES, candidate),
        (secret_scan._PLACEHOLDER_WORDS, lower),
        (r"""[=:] ?["']?\Z""", before),
        ("^@", after),
        (secret_scan._CREDENTIAL_WORDS, last_word),
        (secret_scan._CREDENTIAL_WORDS, last_three_words),
        (secret_scan._IDENTIFIER_WORDS, last_three_words),
        (secret_scan._PLACEHOLDER_WORDS, last_three_words + next_three_words),
        *((pattern, path.lower()) for pattern in secret_scan._PATH_WORDS),
    ]
    return [
        length,
        *(
            sum(transition in group.split() for transition in transitions) / length
            for group in transition_groups
        ),
        sum(a == b for a, b in pairwise(candidate)) / length,
        len(covered_positions) / length,
        *(bool(re.search(pattern, target)) for pattern, target in pattern_checks),
    ]
