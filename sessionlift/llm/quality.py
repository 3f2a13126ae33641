"""Quality filters for repetitive text, with repetition measured exactly using a suffix array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlift.llm.arrays import lengths_to_run_ids
from sessionlift.llm.documents import utf8_bytes, select_with_results, to_working_df
from sessionlift.llm.shards import Columns, apply_shard_udf
from sessionlift.llm.suffix_array import lcp_array, suffix_array
from sessionlift.llm.words import SPANS_TYPE, WHITE_SPACE, TokenizedTexts

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "longest_repeat",
)


def _find_maximal_repeats(
    words: TokenizedTexts, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each within-text repeat that is not contained in a longer repeat."""
    # Each text gets a disjoint alphabet and a unique sentinel, so one suffix array can cover the whole shard.
    encoded = pa.array(
        lengths_to_run_ids(words.counts) << 32 | words.ids
    ).dictionary_encode()
    sentinels = len(encoded.dictionary) + np.arange(len(words.counts))
    symbols = np.insert(encoded.indices.to_numpy(), words.bounds[1:], sentinels)
    suffix_order = suffix_array(symbols)
    lcp = lcp_array(symbols, suffix_order)

    # The deepest LCP interval containing a suffix gives the longest repeat starting at that position.
    depths = np.empty_like(lcp)
    depths[suffix_order] = np.maximum(lcp, np.append(lcp[1:], 0))
    depths = depths[symbols < len(encoded.dictionary)]
    starts = np.flatnonzero(
        (depths >= min_words) & (depths >= np.append(0, depths)[:-1])
    )
    return starts, depths[starts]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_quality_metrics(shard: pa.RecordBatch, min_repeat: int) -> Columns:
    words = TokenizedTexts(shard["text"])
    starts, lengths = _find_maximal_repeats(words, min_repeat)
    spans, n_repeat_words = words.union(starts, starts + lengths)
    longest_repeat = np.zeros(len(shard), np.int64)
    np.maximum.at(longest_repeat, words.text_of(starts), lengths)
    return {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, WHITE_SPACE + _CONTINUATION_BYTES))
            for text in words.texts
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in words.texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in words.texts],
        "n_repeat_words": n_repeat_words,
        "longest_repeat": longest_repeat,
        "repeat_spans": spans,
    }


def evaluate_repetition(
    docs: DataFrame,
    min_repeat: int = 5,
    min_words: int = 10,
    max_covered_percent: int = 20,
    max_repeat: int = 100,
) -> DataFrame:
    """Find the maximal repeats of at least ``min_repeat`` words within each text, and add a ``kept`` flag.

    A text is kept if it has at least ``min_words`` words, repeats cover at most ``max_covered_percent`` of them, and no
    repeat is longer than ``max_repeat`` words. Words are split on ASCII whitespace and compared exactly. Every
    occurrence of a repeat counts, including the first and any that overlap.

    Also adds ``n_words``, ``word_chars``, ``n_symbols`` (characters in ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line), ``n_repeat_words``, ``longest_repeat`` and ``repeat_spans`` (merged half-open
    ranges of 0-based word indices). Null or empty texts have zero counts and are not kept. Rows are evaluated
    independently, without a shuffle. Other columns are handled as described in :mod:`sessionlift.llm`.
    """
    if min_repeat < 1:
        raise ValueError("A repeat needs at least one word")
    schema = ", ".join(
        [*(f"{name} long" for name in _COUNT_COLUMNS), f"repeat_spans {SPANS_TYPE}"]
    )
    metrics = apply_shard_udf(
        lambda shard: _compute_quality_metrics(shard, min_repeat),
        schema,
        text=utf8_bytes(),
    )
    results = {
        name: F.col("measured")[name] for name in (*_COUNT_COLUMNS, "repeat_spans")
    }
    results["kept"] = (
        (results["n_words"] >= min_words)
        & (100 * results["n_repeat_words"] <= max_covered_percent * results["n_words"])
        & (results["longest_repeat"] <= max_repeat)
    )
    return select_with_results(
        docs, to_working_df(docs).withColumn("measured", metrics), results
    )
