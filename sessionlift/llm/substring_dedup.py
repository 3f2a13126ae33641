"""Substring deduplication using a suffix tree of the corpus, partitioned into subtrees that fit in memory.

The tree is word-level and is truncated one word deeper than the minimum repeat length, so each leaf is a fixed-width
record and no task needs the corpus itself.

1. A prefilter with no false negatives drops suffixes that cannot be under a deep node (usually most of them).
2. Prefixes are extended one word at a time until the suffixes under each prefix fit in memory.
3. Suffixes are shuffled by prefix, and each group builds its :mod:`~sessionlift.llm.subtrees`. Left-diverse deep nodes
   mark where a maximal repeat starts and branching ones where it ends, so a repeat of any length yields two rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlift.llm.arrays import (
    to_binary_array,
    run_start_mask,
    from_binary_array,
    merge_spans,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from sessionlift.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    NULL_ID_SORT_KEY,
    with_document_key,
    total_text_bytes,
    utf8_bytes,
    select_with_results,
)
from sessionlift.llm.recurrence import owner, find_duplicate_postings
from sessionlift.llm.shards import (
    BUCKET_SCHEMA,
    Columns,
    arrow_schema,
    to_record_batch,
    bucketed,
    map_shards,
    apply_shard_udf,
)
from sessionlift.llm.steps import stored_steps
from sessionlift.llm.subtrees import NO_WORD, make_leaf_dtype, find_repeat_boundaries
from sessionlift.llm.words import (
    SPANS_TYPE,
    TokenizedTexts,
    extend_hashes,
    ngram_hashes,
)
from sessionlift.session import shuffle_partitions
from sessionlift.storage.scratch import materialize

_PREFIXES_PER_GROUP = 4
# Groups are hash-partitioned. With only one per task, a third of the tasks would be idle while others got several.
_MIN_GROUPS_PER_TASK = 6
_MAX_LISTED_PREFIXES = 2**20
# Maximum leaves a shard sends to one node. Further copies of the same window in that shard are known duplicates.
_LEAVES_PER_NODE_AND_SHARD = 8
_MIN_WAVE_BYTES = 256 * 2**20
_PASSAGE_SHARD_BYTES = 2 * 2**20
_MARK_SCHEMA = "place long, variant long, mark long"

SplitPrefixes = list[np.ndarray | None]


def _pack_runs(starts: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    """Pack each run of consecutive window starts within a text into one int64, as ``start << 32 | count``."""
    return starts.astype(np.int64) << 32 | counts


def _unpack_runs(
    runs: pa.Array, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack per-text lists of packed runs into text indices, start positions and exclusive end positions."""
    packed = runs.flatten().to_numpy()
    text_ids = lengths_to_run_ids(pc.list_value_length(runs).fill_null(0).to_numpy())
    starts = words.bounds[text_ids] + (packed >> 32)
    return text_ids, starts, starts + (packed & 0xFFFFFFFF)


def _find_candidate_runs(
    keyed_docs: DataFrame, corpus_bytes: int, window: int
) -> DataFrame:
    """Return the runs of windows that may be duplicates, grouped by ``owner``.

    A window's minimizer is the smallest hash among its n-grams of half the window length. Equal windows have equal
    minimizers and adjacent windows usually share one, so a few minimizers per text find every duplicate window, with
    some false positives.
    """
    ngram_size = (window + 1) // 2

    def build_postings(shard: pa.RecordBatch) -> np.ndarray:
        words = TokenizedTexts(shard["text"])
        counts = np.maximum(words.counts - window + 1, 0)
        positions = concat_ranges(words.bounds[:-1], counts)
        text_ids = lengths_to_run_ids(counts)
        ngrams = ngram_hashes(words.hashes(), ngram_size).view(np.int64)
        n_windows = max(len(words.ids) - window + 1, 0)
        minimizers = reduce(
            np.minimum,
            (ngrams[i : i + n_windows] for i in range(window - ngram_size + 1)),
        )[positions]
        # In periodic text the minimizer recurs without changing, so emit a new posting to detect it as a duplicate.
        run_starts = np.flatnonzero(
            run_start_mask(minimizers)
            | run_start_mask(text_ids)
            | (ngrams[positions + window - ngram_size] == minimizers)
        )
        runs = _pack_runs(
            positions[run_starts] - words.bounds[text_ids[run_starts]],
            np.diff(run_starts, append=len(minimizers)),
        )
        return np.column_stack(
            [
                minimizers[run_starts],
                shard["owner"].to_numpy()[text_ids[run_starts]],
                runs,
            ]
        )

    postings = find_duplicate_postings(
        keyed_docs, corpus_bytes, build_postings, ["owner", "run"]
    )
    return postings.groupBy("owner").agg(F.collect_set("run").alias("runs"))


def _extract_candidate_passages(
    keyed_docs: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return one row per run of candidate suffixes, with its ``start``, count of ``suffixes`` and hashed ``words``.

    A passage shared by very many documents would skew its nodes. Copies beyond the per-shard limit are therefore
    emitted with empty ``words`` and are not shuffled to the subtrees.
    """

    def extract_passages(shard: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(shard["text"])
        hashes = words.hashes()
        place = shard["place"].to_numpy()
        variant = shard["variant"].to_numpy()
        text_ids, starts, ends = _unpack_runs(shard["runs"], words)
        ends = np.minimum(ends, words.bounds[text_ids + 1] - window + 1)
        keep_mask = (starts < ends) & (run_start_mask(place) | run_start_mask(variant))[
            text_ids
        ]
        starts, ends = merge_spans(starts[keep_mask], ends[keep_mask], words.bounds)
        positions = concat_ranges(starts, ends - starts)
        window_hashes = ngram_hashes(hashes, window)[positions]
        limit = _LEAVES_PER_NODE_AND_SHARD
        order = np.argsort(window_hashes, kind="stable")
        is_over_limit = np.zeros(len(positions), bool)
        is_over_limit[order[limit:]] = (
            window_hashes[order[limit:]] == window_hashes[order[:-limit]]
        )

        parts = positions[~is_over_limit], positions[is_over_limit]
        candidate_runs, duplicate_runs = (
            merge_spans(part, part + 1, words.bounds) for part in parts
        )
        starts, ends = np.concatenate([candidate_runs, duplicate_runs], axis=1)
        word_counts = np.where(
            np.arange(len(starts)) < len(candidate_runs[0]),
            ends - starts + window - 1,
            0,
        )
        text_ids = words.text_of(starts)
        return {
            "place": place[text_ids],
            "variant": variant[text_ids],
            "start": starts - words.bounds[text_ids],
            "suffixes": ends - starts,
            "words": to_binary_array(
                hashes[concat_ranges(starts, word_counts)], word_counts
            ),
        }

    joined_df = (
        keyed_docs.select(*DOCUMENT_KEY_COLUMNS, owner(), utf8_bytes())
        .join(candidates, "owner")
        .sortWithinPartitions(*DOCUMENT_KEY_COLUMNS)
    )
    return map_shards(
        joined_df,
        extract_passages,
        "place long, variant long, start long, suffixes long, words binary",
    )


def _extract_suffixes(
    shard: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of a shard of passages, and the start position of each suffix in them."""
    counts = shard["suffixes"].to_numpy()
    return from_binary_array(shard["words"], np.uint64), concat_ranges(
        lengths_to_offsets(counts + window - 1)[:-1], counts
    )


def _resolve_prefix_hashes(
    hashes: np.ndarray, positions: np.ndarray, split_prefixes: SplitPrefixes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each suffix's shortest unsplit prefix, and the indices of suffixes split at every depth."""
    prefixes = np.zeros(len(positions), np.uint64)
    active = np.arange(len(positions))
    for depth, hot_prefixes in enumerate(split_prefixes):
        if hot_prefixes is not None:
            active = active[
                pc.is_in(prefixes[active], pa.array(hot_prefixes)).to_numpy(
                    zero_copy_only=False
                )
            ]
        prefixes[active] = extend_hashes(
            prefixes[active], hashes[positions[active] + depth]
        )
    return prefixes, active


def _find_prefixes_to_split(
    passages: DataFrame, window: int, limit: int, max_listed: int = _MAX_LISTED_PREFIXES
) -> SplitPrefixes:
    """Return, per depth, the hashes of prefixes that have over ``limit`` suffixes and must be split by the next word.

    If a depth has more than ``max_listed`` such prefixes, its entry is ``None`` and every prefix at that depth is
    split, so no list is needed.
    """
    split_prefixes: SplitPrefixes = [None]
    while len(split_prefixes) < window:
        splits_bc = passages.sparkSession.sparkContext.broadcast(split_prefixes)

        def count_suffixes(
            shard: pa.RecordBatch, splits_bc: Broadcast = splits_bc
        ) -> Columns:
            prefixes, active = _resolve_prefix_hashes(
                *_extract_suffixes(shard, window), splits_bc.value
            )
            return dict(
                zip(
                    ("prefix", "suffixes"),
                    np.unique(prefixes[active].view(np.int64), return_counts=True),
                )
            )

        counts = map_shards(
            passages, count_suffixes, "prefix long, suffixes long", "words"
        )
        totals = (
            counts.groupBy("prefix")
            .agg(F.sum("suffixes").alias("suffixes"))
            .filter(F.col("suffixes") > limit)
        )
        hot_prefixes = totals.limit(max_listed + 1).toArrow()["prefix"]
        splits_bc.destroy()
        if not len(hot_prefixes):
            break
        split_prefixes.append(
            hot_prefixes.to_numpy().view(np.uint64)
            if len(hot_prefixes) <= max_listed
            else None
        )
    return split_prefixes


def _leaves(
    shard: pa.RecordBatch,
    hashes: np.ndarray,
    positions: np.ndarray,
    wanted: np.ndarray,
    window: int,
) -> np.ndarray:
    """Build leaf records for the suffixes indexed by ``wanted``. Neighbours outside the passage are ``NO_WORD``."""
    counts = shard["suffixes"].to_numpy()
    positions = positions[wanted]
    passage_ids = lengths_to_run_ids(counts)[wanted]
    offsets = concat_ranges(np.zeros_like(counts), counts)[wanted]
    leaves = np.empty(len(wanted), make_leaf_dtype(window))
    leaves["path"][:, :window] = sliding_window_view(hashes.astype(np.uint32), window)[
        positions
    ]
    leaves["path"][:, window] = ngram_hashes(hashes, window)[positions] >> 32
    has_neighbour = np.column_stack([offsets > 0, offsets < counts[passage_ids] - 1])
    leaves["neighbours"] = np.where(
        has_neighbour,
        hashes.take(positions[:, None] + [-1, window], mode="clip"),
        NO_WORD,
    )
    leaves["undecided"] = True
    leaves["start"] = shard["start"].to_numpy()[passage_ids] + offsets
    for field in DOCUMENT_KEY_COLUMNS:
        leaves[field] = shard[field].to_numpy()[passage_ids]
    return leaves


def _compute_subtree_marks(
    passages: DataFrame, window: int, splits_bc: Broadcast, n_groups: int, wave: range
) -> DataFrame:
    """Find the repeat boundaries for one ``wave`` (a range of group ids).

    Each ``mark`` is ``2 * window_start + side``, where side is 0 for a repeat's first window and 1 for its last.
    """
    output_schema = arrow_schema(_MARK_SCHEMA)

    def bucket_leaves(shard: pa.RecordBatch) -> Columns:
        hashes, positions = _extract_suffixes(shard, window)
        group_ids = (
            _resolve_prefix_hashes(hashes, positions, splits_bc.value)[0] >> 24
        ).astype(np.int64) % n_groups
        wave_indices = np.flatnonzero(
            (group_ids >= wave.start) & (group_ids < wave.stop)
        )
        return bucketed(
            _leaves(shard, hashes, positions, wave_indices, window),
            group_ids[wave_indices],
        )

    def find_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = np.empty(0, make_leaf_dtype(window))
        for batch, next_batch in pairwise(chain(batches, [None])):
            new_leaves = from_binary_array(batch["records"], pending.dtype)
            leaves = (
                np.concatenate([pending, new_leaves]) if len(pending) else new_leaves
            )
            boundaries, sides, pending = find_repeat_boundaries(
                leaves, is_complete=next_batch is None
            )
            marks = 2 * boundaries["start"].astype(np.int64) + sides
            yield to_record_batch(
                {
                    "place": boundaries["place"].copy(),
                    "variant": boundaries["variant"].copy(),
                    "mark": marks,
                },
                output_schema,
            )

    leaves_df = map_shards(
        passages, bucket_leaves, BUCKET_SCHEMA, "words", _PASSAGE_SHARD_BYTES
    )
    return leaves_df.groupBy("bucket").applyInArrow(find_marks, _MARK_SCHEMA)


def _compute_repeat_marks(
    keyed_docs: DataFrame, window: int, group_suffixes: int, wave_bytes: int | None
) -> DataFrame:
    """Union the :func:`_compute_subtree_marks` of all groups with the marks of copies beyond the per-shard limit."""
    spark = keyed_docs.sparkSession
    corpus_bytes = total_text_bytes(keyed_docs)
    candidates = materialize(_find_candidate_runs(keyed_docs, corpus_bytes, window))
    passages = materialize(_extract_candidate_passages(keyed_docs, candidates, window))
    has_words = F.length("words") > 0
    boundary_marks = F.array(
        2 * F.col("start"), 2 * (F.col("start") + F.col("suffixes")) - 1
    )
    mark_dfs = [
        passages.filter(~has_words).select(
            *DOCUMENT_KEY_COLUMNS, F.explode(boundary_marks).alias("mark")
        )
    ]
    passages = passages.filter(has_words)

    n_suffixes = passages.agg(F.sum("suffixes")).first()[0] or 0
    splits_bc = spark.sparkContext.broadcast(
        _find_prefixes_to_split(passages, window, group_suffixes // _PREFIXES_PER_GROUP)
    )
    n_waves = math.ceil(
        n_suffixes
        * make_leaf_dtype(window).itemsize
        / (wave_bytes or max(corpus_bytes, _MIN_WAVE_BYTES))
    )
    for wave in range(n_waves):
        wave_size = max(
            math.ceil(n_suffixes / n_waves / group_suffixes),
            _MIN_GROUPS_PER_TASK * shuffle_partitions(spark),
        )
        group_ids = range(wave * wave_size, (wave + 1) * wave_size)
        mark_dfs.append(
            materialize(
                _compute_subtree_marks(
                    passages, window, splits_bc, n_waves * wave_size, group_ids
                )
            )
        )
    return reduce(DataFrame.unionByName, mark_dfs)


def _find_repeated_windows(
    keyed_docs: DataFrame, window: int, group_suffixes: int, wave_bytes: int | None
) -> DataFrame:
    """Return each document's maximal repeats as packed runs of windows. Start and end marks alternate within a text."""
    if window < 1:
        raise ValueError("A window needs at least one word")

    def pack_run(start_mark: Column, end_mark: Column) -> Column:
        return F.shiftleft(start_mark, 31) + F.shiftright(end_mark - start_mark + 1, 1)

    start_marks = F.filter("marks", lambda mark: mark % 2 == 0)
    end_marks = F.filter("marks", lambda mark: mark % 2 == 1)
    with stored_steps(keyed_docs.sparkSession) as persist_result:
        marks_by_doc = _compute_repeat_marks(
            keyed_docs, window, group_suffixes, wave_bytes
        ).groupBy(*DOCUMENT_KEY_COLUMNS)
        sorted_marks = marks_by_doc.agg(
            F.sort_array(F.collect_set("mark")).alias("marks")
        )
        return persist_result(
            sorted_marks.select(
                *DOCUMENT_KEY_COLUMNS,
                F.zip_with(start_marks, end_marks, pack_run).alias("runs"),
            )
        )


def find_maximal_repeats(
    docs: DataFrame,
    window: int = 20,
    group_suffixes: int = 2**18,
    wave_bytes: int | None = None,
) -> DataFrame:
    """Return the passages that :func:`dedup_substrings` would remove, as ``doc_id``, ``start`` and ``length``.

    ``start`` (zero-based) and ``length`` are in words. Every sequence of ``window`` words in a passage also starts
    earlier in the corpus, and the passage extends for as long as an earlier occurrence matches. Passages in one text
    may overlap. Duplicate rows are reported once, and texts with no repeats are omitted.
    """
    repeats_df = _find_repeated_windows(
        with_document_key(docs), window, group_suffixes, wave_bytes
    )
    return repeats_df.select("place", F.explode("runs").alias("run")).select(
        F.nullif("place", F.lit(NULL_ID_SORT_KEY)).alias("doc_id"),
        F.shiftright("run", 32).alias("start"),
        (F.col("run").bitwiseAND(2**32 - 1) + window - 1).alias("length"),
    )


def dedup_substrings(
    docs: DataFrame,
    window: int = 20,
    group_suffixes: int = 2**18,
    wave_bytes: int | None = None,
) -> DataFrame:
    """Remove every sequence of ``window`` or more words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization. Repeats are detected on the
    original input, may overlap their first occurrence, and never cross document boundaries.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (the output of :func:`find_maximal_repeats`, merged into
    half-open ranges of zero-based word indices) and ``kept_text``, which is null for a null text. See
    :mod:`sessionlift.llm` for how ties, duplicate rows and other columns are handled.

    Each task holds about ``group_suffixes`` distinct suffixes in memory at a time. Groups are shuffled in waves of
    ``wave_bytes`` (default: the corpus size), which bounds disk usage regardless of the duplication rate. Neither
    setting affects the result.
    """
    keyed_docs = with_document_key(docs)
    repeats_df = _find_repeated_windows(keyed_docs, window, group_suffixes, wave_bytes)

    def remove_repeats(shard: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(shard["text"])
        _, starts, ends = _unpack_runs(shard["runs"], words)
        spans, n_removed = words.union(starts, ends + window - 1)
        deduped_texts = words.without(starts, ends + window - 1)
        return {
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed_spans": spans,
            "kept": deduped_texts,
        }

    schema = f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept binary"
    keyed_docs = keyed_docs.join(repeats_df, DOCUMENT_KEY_COLUMNS, "left")
    keyed_docs = keyed_docs.withColumn(
        "cut",
        apply_shard_udf(remove_repeats, schema, text=utf8_bytes(), runs=F.col("runs")),
    )
    result_cols = {
        name: F.col("cut")[name] for name in ("n_words", "n_removed", "removed_spans")
    }
    result_cols["kept_text"] = F.when(
        F.col("text").isNotNull(), F.col("cut.kept").cast("string")
    )
    return select_with_results(docs, keyed_docs, result_cols)
