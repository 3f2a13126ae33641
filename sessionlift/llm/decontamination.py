"""Benchmark decontamination using a per-shard FM-index. The corpus is never shuffled."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlift.llm.arrays import lengths_to_run_ids, concat_ranges
from sessionlift.llm.documents import (
    total_text_bytes,
    utf8_bytes,
    select_with_results,
    to_working_df,
)
from sessionlift.llm.fm_index import FMIndex
from sessionlift.llm.shards import Columns, apply_shard_udf
from sessionlift.llm.words import NOT_ALPHANUMERIC, SPANS_TYPE, TokenizedTexts
from sessionlift.storage.scratch import checkpoint

_ABSENT, _TEXT_END, _FIRST_WORD = range(3)
_SCHEMA = f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>, kept binary"


def _iter_benchmark_ngram_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[Columns]:
    """Yield the benchmark's n-grams in blocks that each cover about ``block_bytes`` of item text."""
    items = benchmark.select(F.col("item_id").cast("string"), utf8_bytes()).distinct()
    num_blocks = total_text_bytes(items) // block_bytes + 1
    for block_id in range(num_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        words = TokenizedTexts(block["text"], NOT_ALPHANUMERIC, lower=True)
        ngram_lengths = np.minimum(words.counts, window)
        ngram_counts = np.where(ngram_lengths > 0, words.counts - ngram_lengths + 1, 0)
        yield {
            "item_ids": block["item_id"].to_pylist(),
            "vocabulary": words.vocabulary,
            "words": words.ids,
            "starts": concat_ranges(words.bounds[:-1], ngram_counts).astype(np.int32),
            "lengths": np.repeat(ngram_lengths, ngram_counts).astype(np.int32),
            "items": lengths_to_run_ids(ngram_counts).astype(np.int32),
        }


def _find_ngram_matches(
    words: TokenizedTexts, phrases: Columns
) -> tuple[np.ndarray, np.ndarray, list[frozenset[str]]]:
    """Return the start and end position of each n-gram match, and the ids of the items that contain the n-gram."""
    symbols = np.insert(words.ids + _FIRST_WORD, words.bounds[1:], _TEXT_END)
    index = FMIndex(symbols)
    shard_word_ids = (
        pc.index_in(phrases["vocabulary"], words.vocabulary)
        .fill_null(_ABSENT - _FIRST_WORD)
        .to_numpy()
    )
    rows, counts = index.search(
        (shard_word_ids + _FIRST_WORD)[phrases["words"]],
        phrases["starts"],
        phrases["lengths"],
    )

    # Deduplicate n-grams shared by several items so that each is located only once.
    matched = np.flatnonzero(counts)
    _, first_indices, inverse = np.unique(
        rows[matched] << 32 | phrases["lengths"][matched],
        return_index=True,
        return_inverse=True,
    )
    items_by_ngram: list[set[str | None]] = [set() for _ in first_indices]
    for ngram_id, item_idx in zip(inverse.tolist(), phrases["items"][matched].tolist()):
        items_by_ngram[ngram_id].add(phrases["item_ids"][item_idx])
    item_ids = [frozenset(ids - {None}) for ids in items_by_ngram]
    matched = matched[first_indices]

    positions = index.locate(concat_ranges(rows[matched], counts[matched]))
    ngram_ids = lengths_to_run_ids(counts[matched])
    starts = positions - np.searchsorted(
        np.flatnonzero(symbols == _TEXT_END), positions
    )
    return (
        starts,
        starts + phrases["lengths"][matched][ngram_ids],
        [item_ids[ngram_id] for ngram_id in ngram_ids.tolist()],
    )


def _search_shard(phrases: Broadcast, shard: pa.RecordBatch) -> Columns:
    """Search a shard for one block of n-grams and merge the matches with those from previous blocks."""
    words = TokenizedTexts(shard["text"], NOT_ALPHANUMERIC, lower=True)
    starts, ends, match_item_ids = _find_ngram_matches(words, phrases.value)
    item_ids = [set(prev_ids) for prev_ids in shard["item_ids"].to_pylist()]
    for doc_idx, ids in set(zip(words.text_of(starts).tolist(), match_item_ids)):
        item_ids[doc_idx] |= ids

    prev_spans = shard["hit_spans"].flatten()
    doc_offsets = np.repeat(
        words.bounds[:-1], pc.list_value_length(shard["hit_spans"]).to_numpy()
    )
    starts = np.concatenate(
        [starts, doc_offsets + prev_spans.field("start").to_numpy()]
    )
    ends = np.concatenate([ends, doc_offsets + prev_spans.field("end").to_numpy()])
    spans, hit_counts = words.union(starts, ends)
    return {
        "n_words": words.counts,
        "n_hit": hit_counts,
        "hit_spans": spans,
        "item_ids": pa.array([sorted(ids) for ids in item_ids], pa.list_(pa.string())),
        "kept": pc.if_else(hit_counts > 0, words.without(starts, ends), None),
    }


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Find every occurrence in ``docs`` of a ``window``-word n-gram from a ``benchmark`` item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, compared exactly after lowercasing A-Z. An item
    shorter than ``window`` is treated as a single n-gram, and an item with no words matches nothing.

    Adds ``n_words``, ``n_hit`` (the number of words covered by a match), ``hit_spans`` (those words as merged half-open
    ranges of 0-based word indices), ``item_ids`` (distinct and sorted, as strings) and ``kept_text`` (the text with the
    spans removed, or null if the text is null). An item with a null id still matches but is omitted from ``item_ids``.
    See :mod:`sessionlift.llm` for how duplicate rows and other columns are handled.

    The benchmark's size is computed first, then it is broadcast in blocks of about ``block_bytes``. Each block requires
    one pass over the corpus.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    working_df = to_working_df(docs)
    ngram_broadcast = None
    prev_matches = {
        "hit_spans": F.array().cast(SPANS_TYPE),
        "item_ids": F.array().cast("array<string>"),
    }
    for phrases in _iter_benchmark_ngram_blocks(benchmark, window, block_bytes):
        if ngram_broadcast is not None:
            working_df = checkpoint(working_df)
            ngram_broadcast.unpersist()
        ngram_broadcast = docs.sparkSession.sparkContext.broadcast(phrases)
        working_df = working_df.withColumn(
            "found",
            apply_shard_udf(
                partial(_search_shard, ngram_broadcast),
                _SCHEMA,
                text=utf8_bytes(),
                **prev_matches,
            ),
        )
        prev_matches = {name: F.col("found")[name] for name in prev_matches}
    results = {
        name: F.col("found")[name]
        for name in ("n_words", "n_hit", "hit_spans", "item_ids")
    }
    results["kept_text"] = F.coalesce(F.col("found.kept").cast("string"), "text")
    return select_with_results(docs, working_df, results)
