"""Deduplicate runs of consecutive lines across a corpus, using only built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlift.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    with_document_key,
    select_with_struct_fields,
)
from sessionlift.llm.steps import let


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _non_blank_line_indices(lines: Column) -> Column:
    """Return the indices of the non-blank lines."""
    return F.array_compact(
        F.transform(lines, lambda line, index: F.when(line.rlike(r"\S"), index))
    )


def _window_starts(items: Column, window: int) -> Column:
    """Return the start index of each sliding window over ``items``."""
    num_windows = F.greatest(F.size(items) - window + 1, F.lit(0))
    return F.transform(F.slice(items, 1, num_windows), lambda _, index: index)


def _hash_windows(lines: Column, window: int) -> Column:
    """Return the start index and line hashes of each sliding window of non-blank lines."""

    def build_windows(hashes: Column) -> Column:
        def build_window(start: Column) -> Column:
            return F.struct(
                start.alias("start"),
                *(hashes[start + i].alias(f"hash_{i}") for i in range(window)),
            )

        return F.transform(_window_starts(hashes, window), build_window)

    return let(
        F.transform(
            _non_blank_line_indices(lines), lambda index: F.xxhash64(lines[index])
        ),
        build_windows,
    )


def _duplicate_line_indices(
    non_blank_indices: Column, first_seen_starts: Column, window: int
) -> Column:
    """Return the ascending indices of the lines in any window whose start is not in ``first_seen_starts``."""
    duplicate_starts = F.array_except(
        _window_starts(non_blank_indices, window), first_seen_starts
    )
    indices_by_window = F.transform(
        duplicate_starts,
        lambda start: F.array(*(non_blank_indices[start + i] for i in range(window))),
    )
    return F.array_distinct(F.flatten(indices_by_window))


def _remove_lines(lines: Column, removed_indices: Column) -> Column:
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
    )
    next_indices = F.transform(removed_indices, lambda index: index + 1)
    spans = F.zip_with(
        F.array_except(removed_indices, next_indices),
        F.array_except(next_indices, removed_indices),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    has_text = F.col("text").isNotNull()
    return F.struct(
        F.when(has_text, F.size(lines)).otherwise(0).cast("long").alias("n_lines"),
        F.size(removed_indices).cast("long").alias("n_removed"),
        spans.alias("removed_spans"),
        F.when(
            has_text,
            F.array_join(
                F.transform(retained_indices, lambda index: lines[index]), "\n"
            ),
        ).alias("kept_text"),
    )


def dedup_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove every run of ``window`` consecutive lines that already occurred earlier in the corpus.

    Lines are split on line feeds and compared exactly, using 64-bit hashes. Windows overlap and are evaluated against
    the original input. Blank lines are skipped and never removed. A text with too few lines for a window is unchanged.

    Adds ``n_lines``, ``n_removed``, ``removed_spans`` (merged half-open ranges of zero-based line indices) and
    ``kept_text``, which is null for a null text. See :mod:`sessionlift.llm` for handling of ties, duplicate rows and
    other columns.

    Only the first occurrence of each window is computed; all others are duplicates by exclusion. This avoids skew: a
    window present in every document is pre-aggregated to one row per task before the shuffle and is never a join key.
    """
    if window < 1:
        raise ValueError("A window needs at least one line")
    keyed_docs = with_document_key(docs)
    windows_df = keyed_docs.select(
        *DOCUMENT_KEY_COLUMNS,
        F.inline(let(_split_lines(), lambda lines: _hash_windows(lines, window))),
    )
    earliest = F.min(F.struct(*DOCUMENT_KEY_COLUMNS, "start")).alias("earliest")
    first_occurrences_df = (
        windows_df.groupBy(*(f"hash_{i}" for i in range(window)))
        .agg(earliest)
        .select("earliest.*")
    )
    by_document_df = first_occurrences_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.collect_list("start").alias("first_seen")
    )
    first_seen_starts = F.coalesce("first_seen", F.array().cast("array<int>"))

    def deduplicate(lines: Column) -> Column:
        duplicate_indices = let(
            _non_blank_line_indices(lines),
            lambda indices: _duplicate_line_indices(indices, first_seen_starts, window),
        )
        return let(duplicate_indices, lambda indices: _remove_lines(lines, indices))

    return select_with_struct_fields(
        docs,
        keyed_docs.join(by_document_df, DOCUMENT_KEY_COLUMNS, "left"),
        let(_split_lines(), deduplicate),
    )
