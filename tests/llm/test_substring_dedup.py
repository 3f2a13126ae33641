from __future__ import annotations

import numpy as np
import pytest

from sessionlift.llm.documents import with_document_key
from sessionlift.llm.substring_dedup import (
    _resolve_prefix_hashes,
    _compute_repeat_marks,
    _find_prefixes_to_split,
    dedup_substrings,
    find_maximal_repeats,
)
from sessionlift.llm.subtrees import NO_WORD, make_leaf_dtype, find_repeat_boundaries
from sessionlift.storage.scratch import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    as_spans,
    collect_and_check_passthrough,
    make_near_duplicates,
    make_documents_df,
    in_corpus_order,
    make_long_text,
    words,
)


def brute_force_deduplicate_substrings(documents, window):
    seen, results = set(), {}
    for doc_id, text in documents:
        tokens, removed_positions = words(text), set()
        for start in range(len(tokens) - window + 1):
            ngram = tuple(tokens[start : start + window])
            removed_positions.update(
                range(start, start + window) if ngram in seen else ()
            )
            seen.add(ngram)
        kept_words = [
            word
            for position, word in enumerate(tokens)
            if position not in removed_positions
        ]
        results[doc_id, text] = (
            len(tokens),
            len(removed_positions),
            as_spans(removed_positions),
            kept_words,
        )
    return results


@pytest.mark.parametrize(
    ("window", "extra", "limits"),
    [
        (
            20,
            [
                (2000, make_long_text(60_000)),
                (2001, make_long_text(70_000)),
                (2002, "a b " * 30_000),
            ],
            {},
        ),
        (5, [], {"group_suffixes": 64, "wave_bytes": 60_000}),
    ],
    ids=["long texts", "split prefixes and several waves"],
)
def test_removes_duplicate_windows_after_first_occurrence(spark, window, extra, limits):
    rows = make_near_duplicates(2, 120) + EDGE_CASE_ROWS + extra
    docs_df = make_documents_df(spark, rows)
    expected = brute_force_deduplicate_substrings(in_corpus_order(docs_df), window)
    results = collect_and_check_passthrough(dedup_substrings(docs_df, window, **limits))
    assert len(results) == len(rows)
    for row in results:
        actual = (
            row["n_words"],
            row["n_removed"],
            row["removed_spans"],
            words(row["kept_text"]),
        )
        assert actual == expected[row["doc_id"], row["text"]]
        assert (row["kept_text"] is None) == (row["text"] is None)


def test_long_cross_shard_duplicate_emits_only_two_boundary_marks(spark, fixed_tasks):
    passage = make_long_text(10_000)
    keyed_df = with_document_key(
        make_documents_df(
            spark, [(1, f"one {passage} end"), (2, f"the other {passage} goes on")]
        )
    )
    marks = _compute_repeat_marks(
        keyed_df, window=20, group_suffixes=500, wave_bytes=None
    ).collect()
    assert sorted((row.place, *divmod(row.mark, 2)) for row in marks) == [
        (2, 2, 0),
        (2, 9982, 1),
    ]


def test_maximal_repeats_do_not_extend_past_earlier_occurrences(spark):
    rows = [
        (1, "a b c d e x"),
        (2, "y d e f g"),
        (3, "a b c d e f g"),
        (3, "a b c d e f g"),
        (None, "z b c d"),
    ]
    repeats = (
        find_maximal_repeats(make_documents_df(spark, rows), window=3)
        .orderBy("doc_id", "start")
        .collect()
    )
    assert repeats == [(None, 1, 3), (3, 0, 5), (3, 3, 4)]


def test_batching_skewed_nodes_matches_brute_force_with_bounded_memory():
    rng = np.random.default_rng(1)
    leaves = np.zeros(3000, make_leaf_dtype(2))
    leaves["path"][:, 0], leaves["neighbours"] = rng.integers(
        2, size=3000
    ), rng.integers(6, size=(3000, 2))
    leaves["place"], leaves["undecided"] = rng.permutation(3000), True
    seen, expected = set(), set()
    for leaf in np.sort(leaves[["place", "path", "neighbours"]], order="place"):
        node, contexts = leaf["path"][0], list(enumerate(leaf["neighbours"]))
        for side, word in contexts:
            if node in seen and (word == NO_WORD or (node, side, word) not in seen):
                expected.add((leaf["place"], side))
        seen |= {node, *((node, *context) for context in contexts)}

    pending, actual = leaves[:0], []
    for batch_number, batch in enumerate(np.split(leaves, 10), 1):
        boundaries, sides, pending = find_repeat_boundaries(
            np.concatenate([pending, batch]), is_complete=batch_number == 10
        )
        actual += zip(boundaries["place"], sides)
        assert len(pending) <= 22
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    "max_listed", [100, 0], ids=["listed prefixes", "too many to list"]
)
def test_skewed_prefix_is_split_into_bounded_groups(spark, max_listed):
    rng = np.random.default_rng(0)
    hashes = np.where(
        rng.random(5019) < 0.5, 7, rng.integers(2**62, size=5019)
    ).astype(np.uint64)
    passages_df = create_small_df(
        spark, [(5000, hashes.tobytes())], "suffixes long, words binary"
    )
    split_prefixes = _find_prefixes_to_split(
        passages_df, window=20, limit=500, max_listed=max_listed
    )
    prefixes, _ = _resolve_prefix_hashes(hashes, np.arange(5000), split_prefixes)
    assert len(split_prefixes) > 2
    assert np.unique(prefixes, return_counts=True)[1].max() <= 500


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_removes_nothing_when_input_has_no_full_window(spark, rows):
    assert [
        row["n_removed"]
        for row in collect_and_check_passthrough(
            dedup_substrings(make_documents_df(spark, rows))
        )
    ] == [0] * len(rows)
