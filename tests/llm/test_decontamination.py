from __future__ import annotations

import re

import pytest

from sessionlift.llm.decontamination import decontaminate
from sessionlift.storage.scratch import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    as_spans,
    collect_and_check_passthrough,
    make_near_duplicates,
    make_documents_df,
    make_long_text,
    ascii_lower,
)

SCHEMA = "item_id long, text string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_decontaminate(text, items):
    doc_words = words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        ngram_size = min(len(words(item_text)), 10)
        item_ngrams = set(
            zip(*(words(item_text)[offset:] for offset in range(ngram_size)))
        )
        for start, ngram in enumerate(
            zip(*(doc_words[offset:] for offset in range(ngram_size)))
        ):
            if ngram in item_ngrams:
                hit_positions.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    kept_words = [
        word for position, word in enumerate(doc_words) if position not in hit_positions
    ]
    return (
        len(doc_words),
        len(hit_positions),
        as_spans(hit_positions),
        sorted(map(str, item_ids - {None})),
        kept_words,
    )


@pytest.mark.parametrize(
    "block_bytes", [2**20, 500], ids=["one block", "several blocks"]
)
def test_hits_match_brute_force(spark, block_bytes):
    rows = (
        make_near_duplicates(8, 80) + EDGE_CASE_ROWS + [(2000, make_long_text(40_000))]
    )
    edge_case_items = [
        (10, "AGAIN, again!"),
        (9, "again again"),
        (11, None),
        (12, "?!"),
        (None, "p0w8 p1w0"),
        (13, "ÉCOLE"),
    ]
    items = (
        rows[:5]
        + edge_case_items
        + edge_case_items[:1]
        + [(13, "long39998-long39999"), (14, "not in any document")]
    )
    results = collect_and_check_passthrough(
        decontaminate(
            make_documents_df(spark, rows),
            create_small_df(spark, items, SCHEMA),
            block_bytes=block_bytes,
        )
    )
    assert len(results) == len(rows)
    for row in results:
        actual = (
            row["n_words"],
            row["n_hit"],
            row["hit_spans"],
            row["item_ids"],
            words(row["kept_text"]),
        )
        assert actual == brute_force_decontaminate(row["text"], items)
        assert row["n_hit"] or row["kept_text"] == row["text"]


def test_phrases_do_not_match_across_document_boundaries(spark):
    docs_df = create_small_df(
        spark, [(1, "a b"), (2, "c d")], "doc_id long, text string"
    ).coalesce(1)
    assert [
        row.n_hit
        for row in decontaminate(
            docs_df, create_small_df(spark, [(1, "b c")], SCHEMA)
        ).collect()
    ] == [0, 0]


def test_handles_empty_inputs(spark):
    assert (
        decontaminate(
            make_documents_df(spark, []), create_small_df(spark, [(1, "a")], SCHEMA)
        ).collect()
        == []
    )
    results = collect_and_check_passthrough(
        decontaminate(
            make_documents_df(spark, EDGE_CASE_ROWS), create_small_df(spark, [], SCHEMA)
        )
    )
    assert [row["n_hit"] for row in results] == [0] * len(EDGE_CASE_ROWS)
