from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations
from os.path import commonprefix

from sessionlift.llm.quality import evaluate_repetition
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    as_spans,
    collect_and_check_passthrough,
    make_documents_df,
    make_long_text,
    words,
)


def brute_force_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = list(zip(*(tokens[offset:] for offset in range(5))))
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    lcp_lengths = (
        len(commonprefix([tokens[a:], tokens[b:]]))
        for a, b in combinations(range(len(tokens)), 2)
    )
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "longest_repeat": max(
            (length for length in lcp_lengths if length >= 5), default=0
        ),
        "repeat_spans": as_spans(repeated_positions),
        "kept": len(tokens) >= 10 and 100 * len(repeated_positions) <= 20 * len(tokens),
    }


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(9)
    alphabet = ["a ", "b\n", "A ", "é\t", "| ", "c\n\n"]
    texts = ["".join(rng.choices(alphabet[: 2 + i % 5], k=i)) for i in range(80)]
    results = collect_and_check_passthrough(
        evaluate_repetition(
            make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
        )
    )
    assert len(results) == len(texts) + len(EDGE_CASE_ROWS)
    for row in results:
        expected = brute_force_quality_metrics(row["text"])
        assert {name: row[name] for name in expected} == expected


def test_single_long_repeat_rejects_otherwise_valid_document(spark):
    rows = [
        (size, f"{make_long_text(100_000)} {make_long_text(size)}")
        for size in (100, 101)
    ] + [(0, "word " * 200_000)]
    results = collect_and_check_passthrough(
        evaluate_repetition(make_documents_df(spark, rows))
    )
    actual = {row["doc_id"]: (row["longest_repeat"], row["kept"]) for row in results}
    assert actual == {100: (100, True), 101: (101, False), 0: (199_999, False)}


def test_empty_input_returns_no_rows(spark):
    assert evaluate_repetition(make_documents_df(spark, [])).collect() == []
