"""Column expressions shared by several operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repovitals.functions.arrays import let, prefix_sums


def sanitized_text(name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing null with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Compute a struct once per row and add each of its fields as a column."""
    temp_name = unique_column_name(df, "record")
    df = df.withColumn(temp_name, struct_col)
    fields = {
        field: F.col(temp_name)[field] for field in df.schema[temp_name].dataType.names
    }
    return df.withColumns(fields).drop(temp_name)


def interleave(gaps: Column, values: Column) -> Column:
    """Rebuild a text by interleaving the unmatched segments with one value per match."""
    return F.array_join(
        F.zip_with(gaps, values, lambda gap, x: F.concat_ws("", gap, x)), ""
    )


def replace_matches(
    text: Column,
    pattern: str,
    classify_fn: Callable[[Column, Column, Column], Column],
    label_field: str,
    prefilter_pattern: str = "",
    split_fn: Callable[[Column], Column] | None = None,
) -> Column:
    """Replace the regex matches selected by ``classify_fn(match, text_before, text_after)``.

    The context on each side extends to the adjacent match. ``classify_fn`` returns a struct with a
    ``replacement`` (null to keep the match) and the field named by ``label_field``. The result is a
    struct of the new ``text``, ``n_candidates``, ``n_findings`` and ``findings``: the label of each
    replaced match and its character span ``[start, end)`` in the original text.

    ``prefilter_pattern`` is a cheaper pattern that every match contains; texts without it are
    skipped. ``split_fn`` may split a match into consecutive submatches, each of which is then
    treated as a separate match.
    """

    def build_result(matches: Column, gaps: Column, decisions: Column) -> Column:
        def build_finding(start: Column, i: Column) -> Column:
            decision = F.get(decisions, i)
            end = start + F.length(F.get(matches, i))
            finding = F.struct(
                decision[label_field].alias(label_field),
                start.alias("start"),
                end.alias("end"),
            )
            return F.when(decision["replacement"].isNotNull(), finding)

        lengths = F.transform(
            matches, lambda match, i: F.length(F.get(gaps, i)) + F.length(match)
        )
        starts = F.zip_with(
            prefix_sums(lengths), matches, lambda end, match: end - F.length(match)
        )
        replacements = decisions["replacement"]
        values = F.zip_with(
            replacements, matches, lambda new, old: F.coalesce(new, old)
        )
        return F.struct(
            interleave(gaps, values).alias("text"),
            F.size(matches).cast("long").alias("n_candidates"),
            F.size(F.filter(replacements, F.isnotnull))
            .cast("long")
            .alias("n_findings"),
            F.filter(F.transform(starts, build_finding), F.isnotnull).alias("findings"),
        )

    def classify_and_replace(matches: Column, gaps: Column) -> Column:
        decisions = F.transform(
            matches, lambda x, i: classify_fn(x, F.get(gaps, i), F.get(gaps, i + 1))
        )
        return let(decisions, partial(build_result, matches, gaps))

    def process_matches(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, pattern)).otherwise(
            F.array(text)
        )
        if split_fn is None:
            return let(gaps, partial(classify_and_replace, matches))
        return let(F.transform(matches, split_fn), partial(process_submatches, gaps))

    def process_submatches(gaps: Column, submatches: Column) -> Column:
        def pad_gap(gap: Column, next_submatches: Column) -> Column:
            num_empty_gaps = F.coalesce(F.array_size(next_submatches), F.lit(1)) - 1
            return F.concat(F.array(gap), F.array_repeat(F.lit(""), num_empty_gaps))

        gaps = F.flatten(F.zip_with(gaps, submatches, pad_gap))
        return let(
            F.flatten(submatches),
            lambda matches: let(gaps, partial(classify_and_replace, matches)),
        )

    search_text = (
        F.when(text.rlike(prefilter_pattern), text).otherwise("")
        if prefilter_pattern
        else text
    )
    return let(F.regexp_extract_all(search_text, F.lit(pattern), 0), process_matches)


def with_rewritten_text(docs: DataFrame, rewritten: Column) -> DataFrame:
    """Add the fields of a :func:`replace_matches` result as columns. Null text stays null."""

    def preserve_null_text(result: Column) -> Column:
        return result.withField("text", F.when(F.isnotnull("text"), result["text"]))

    return with_struct_fields(docs, let(rewritten, preserve_null_text))
