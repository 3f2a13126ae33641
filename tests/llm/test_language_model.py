from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from sessionlift.llm.language_model import fit_language_model, score_texts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    make_near_duplicates,
    make_documents_df,
    make_long_text,
    ascii_lower,
    words,
)


def tokens(text):
    return [word.encode() for word in words(ascii_lower(text))] + [b""]


def log_space_score(model, counts, text):
    start, transition, emission = map(np.log, model.parameters)
    symbol_by_word = {
        word: rank
        for rank, word in enumerate(
            model.frequent.value["word"].to_pylist()[: emission.shape[1] - 1]
        )
    }
    pool_mass = (
        sum(count + 1 for word, count in counts.items() if word not in symbol_by_word)
        + 1
    )
    prior = start
    for token in tokens(text):
        pool_log_prob = (
            0 if token in symbol_by_word else math.log((counts[token] + 1) / pool_mass)
        )
        alpha = prior + emission[:, symbol_by_word.get(token, -1)] + pool_log_prob
        prior = np.logaddexp.reduce(alpha[:, None] + transition, axis=0)
    return np.logaddexp.reduce(alpha) / math.log(10)


def test_scores_match_reference_forward_pass_and_unigram_counts(spark):
    train_rows = make_near_duplicates(6, 60) + EDGE_CASE_ROWS
    eval_rows = (
        train_rows
        + make_near_duplicates(7, 10)
        + [(2000, make_long_text(20_000) + " the of w1" * 500)]
    )
    model = fit_language_model(
        make_documents_df(spark, train_rows),
        states=3,
        iterations=3,
        emitted_words=20,
        broadcast_words=60,
    )
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    assert model.rare.count() > 0
    assert model.log_likelihoods == sorted(model.log_likelihoods)
    assert all(
        np.allclose(probabilities.sum(axis=-1), 1) for probabilities in model.parameters
    )

    results = collect_and_check_passthrough(
        score_texts(
            make_documents_df(spark, eval_rows).selectExpr("*", "text AS original"),
            model,
        )
    )
    assert len(results) == len(eval_rows)
    for row in results:
        token_counts = np.array([counts[token] for token in tokens(row["original"])])
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(token_counts),
            (token_counts > 0).sum(),
            counts.total(),
        )
        assert row["base_score"] == pytest.approx(
            np.log10((token_counts + 1) / (counts.total() + len(counts) + 1)).sum()
        )
        assert row["score"] == pytest.approx(
            log_space_score(model, counts, row["original"])
        )


def test_handles_empty_inputs(spark):
    model = fit_language_model(make_documents_df(spark, []), iterations=1)
    assert score_texts(make_documents_df(spark, []), model).collect() == []
    (row,) = collect_and_check_passthrough(
        score_texts(make_documents_df(spark, [(1, "two words")]), model)
    )
    assert (row["n_tokens"], row["n_known"], row["base_score"], row["score"]) == (
        3,
        0,
        0,
        pytest.approx(0),
    )
