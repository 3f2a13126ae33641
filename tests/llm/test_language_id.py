from __future__ import annotations

import random

import pytest

from sessionlift.llm.language_id import fit_language_tagger, identify_languages
from sessionlift.storage.scratch import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    make_documents_df,
)

# Three synthetic languages, all of which share the word "so".
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu"],
    "bb": ["sch", "ung", "ei", "lo"],
    "cc": ["да", "но", "ли", "ст"],
}
SCHEMA = "doc_id long, text string, lang string"


def generate_text(language, count, seed):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    )
    return " ".join("so" if rng.random() < 0.1 else word for word in words)


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        (seed, generate_text(language, 60, seed), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    invalid_rows = [(None, None, "xx"), (1, "123 ...", "xx"), (2, "no label", None)]
    return fit_language_tagger(
        create_small_df(spark, rows + rows[:5] + invalid_rows, SCHEMA)
    )


def test_identifies_language_of_held_out_texts(spark, tagger):
    language_by_text = {
        generate_text(language, size, 1000 + size): language
        for language in SYLLABLES
        for size in (3, 40, 50_000)
    }
    results = collect_and_check_passthrough(
        identify_languages(
            make_documents_df(spark, enumerate(language_by_text)), tagger
        )
    )
    assert tagger.languages == list(SYLLABLES)
    assert {row["text"]: row["lang_pred"] for row in results} == language_by_text
    assert all(0.9 < row["score"] <= 1 for row in results)


def test_detects_language_switch_and_tags_shared_words_from_context(spark, tagger):
    text = "kalo mitu so tuka lomi kami tumi schung eiung so ungsch eisch"
    (row,) = collect_and_check_passthrough(
        identify_languages(make_documents_df(spark, [(1, text)]), tagger)
    )
    assert row["language_spans"] == [
        {"start": 0, "end": 7, "lang": "aa"},
        {"start": 7, "end": 12, "lang": "bb"},
    ]
    assert (row["lang_pred"], row["score"]) == ("aa", pytest.approx(7 / 12, abs=0.05))


def test_only_texts_without_letters_are_undetermined(spark, tagger):
    rows = [*EDGE_CASE_ROWS, (1, "123 — 😀 ²")]
    results = collect_and_check_passthrough(
        identify_languages(make_documents_df(spark, rows), tagger)
    )
    assert len(results) == len(rows)
    for row in results:
        has_letter = any(character.isalpha() for character in row["text"] or "")
        assert (row["lang_pred"] != "und") == (row["score"] > 0) == has_letter


def test_handles_empty_inputs(spark, tagger):
    assert identify_languages(make_documents_df(spark, []), tagger).collect() == []
    untrained_tagger = fit_language_tagger(create_small_df(spark, [], SCHEMA))
    results = collect_and_check_passthrough(
        identify_languages(
            make_documents_df(spark, [(1, "words"), (2, None)]), untrained_tagger
        )
    )
    assert [(row["lang_pred"], row["score"]) for row in results] == [("und", 0)] * 2
