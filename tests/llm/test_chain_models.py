"""Check the tagger and language model against brute-force sums over all state paths. All languages are synthetic."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from sessionlift.llm import language_id
from sessionlift.llm.language_model import HmmParameters, _expectation_step
from sessionlift.storage.scratch import create_small_df

NUM_BUCKETS = 64


def hash_to_bucket(*symbols):
    hash_value = 0
    for symbol in symbols:
        hash_value = (hash_value + symbol) * 0x9E3779B97F4A7C15 % 2**64
    return hash_value * NUM_BUCKETS >> 64


def get_feature_indices(word, lexicons):
    form = "".join(filter(str.isalpha, word.lower()))
    codepoints = list(map(ord, form))
    ngrams = [
        (codepoints[i : i + size], 1)
        for size in (1, 2, 3)
        for i in range(len(codepoints) - size + 1)
    ]
    affixes = [
        affix
        for size in range(1, min(len(codepoints), 4) + 1)
        for affix in ((codepoints[:size], 2), (codepoints[-size:], 3))
    ]
    lexicon_features = [
        hash_to_bucket(4 << 32 | i)
        for i, lexicon in enumerate(lexicons)
        if form in lexicon
    ]
    return [
        hash_to_bucket(*symbols, feature_type << 32)
        for symbols, feature_type in ngrams + affixes
    ] + lexicon_features


def compute_path_probabilities(tagger, words):
    scores = [
        tagger.features[:, get_feature_indices(word, tagger.lexicons)].sum(axis=1)
        for word in words
    ]
    weights = {
        path: np.exp(
            sum(map(np.take, scores, path))
            + sum(tagger.transitions[step] for step in pairwise(path))
        )
        for path in product(range(len(tagger.languages)), repeat=len(words))
    }
    total = sum(weights.values())
    return {path: weight / total for path, weight in weights.items()}


@pytest.fixture
def tagger():
    normal = np.random.default_rng(0).normal
    lexicons = [["kalo"], ["zu", "kalo"], []]
    return language_id.LanguageTagger(
        ["aa", "bb", "cc"],
        lexicons,
        normal(0, 0.4, (3, NUM_BUCKETS)),
        normal(size=(3, 3)),
    )


def test_predictions_match_sum_over_all_label_sequences(spark, tagger):
    texts = ["Kalo zu", "émigré, 42 zu KALO brrr!", "x", "one two one 3 two"]
    docs_df = create_small_df(spark, enumerate(texts), "doc_id long, text string")
    for row in language_id.identify_languages(docs_df, tagger).collect():
        words, votes = row.text.split(), np.zeros(3)
        for path, probability in compute_path_probabilities(tagger, words).items():
            np.add.at(
                votes,
                [label for label, word in zip(path, words) if not word.isdigit()],
                probability,
            )
        assert row.lang_pred == tagger.languages[votes.argmax()]
        assert row.score == pytest.approx(votes.max() / votes.sum())


def test_gradients_match_finite_differences(tagger):
    forms = ["kalo", "zu", "other"]
    form_ids = np.array([0, 1, 0, 2, 1])
    labels = np.array([0, 1, 1, 2, 2])
    features = language_id._extract_features(pa.array(forms), tagger)
    gradients = language_id._compute_gradients(
        tagger,
        language_id._TrainingSample(features, 3, form_ids, labels, np.array([3, 2])),
    )

    def compute_log_likelihood():
        sequences = zip(np.split(form_ids, [3]), np.split(labels, [3]))
        return sum(
            np.log(compute_path_probabilities(tagger, np.take(forms, ids))[tuple(path)])
            for ids, path in sequences
        )

    baseline = compute_log_likelihood()
    for weights, gradient in zip((tagger.features, tagger.transitions), gradients):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-7
            assert (compute_log_likelihood() - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )
            weights[index] -= 1e-7


def test_tagger_distinguishes_300_languages(spark):
    alphabets = {
        f"l{i}": [chr(0x4E00 + 3 * i + offset) for offset in range(3)]
        for i in range(300)
    }
    rows = [
        (0, " ".join(map("".join, product(letters, repeat=2))), lang)
        for lang, letters in alphabets.items()
    ]
    docs_df = create_small_df(spark, rows, "doc_id long, text string, lang string")
    fitted_tagger = language_id.fit_language_tagger(docs_df, iterations=4)
    assert (
        len(fitted_tagger.languages) == 300 and fitted_tagger.features.nbytes <= 2**26
    )
    assert (
        language_id.identify_languages(docs_df, fitted_tagger)
        .filter("lang_pred = lang")
        .count()
        == 300
    )


def test_expectation_step_across_partitions_matches_sum_over_all_paths(spark):
    rng = np.random.default_rng(1)
    model = HmmParameters(
        rng.dirichlet([1, 1]), rng.dirichlet([1, 1], 2), rng.dirichlet([1] * 4, 2)
    )
    shards = [
        [rng.integers(4, size=n, dtype=np.uint8) for n in sizes]
        for sizes in ([1, 6], [4], [3, 2, 5])
    ]
    expected = HmmParameters(*map(np.zeros_like, model))
    log_likelihood = 0
    for symbols in sum(shards, []):
        paths = np.array(list(product(range(2), repeat=len(symbols))))
        weights = model.start[paths[:, 0]] * model.transition[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        weights *= model.emission[paths, symbols].prod(axis=1)
        posteriors = weights[:, None] / weights.sum()
        log_likelihood = log_likelihood + np.log(weights.sum())
        for counts, indices in zip(
            expected, (paths[:, :1], (paths[:, :-1], paths[:, 1:]), (paths, symbols))
        ):
            np.add.at(counts, indices, posteriors)

    rows = [
        (np.concatenate(shard).tobytes(), np.array(list(map(len, shard))).tobytes())
        for shard in shards
    ]
    actual, actual_log_likelihood = _expectation_step(
        create_small_df(spark, rows, "symbols binary, lengths binary").repartition(3),
        model,
    )
    assert actual_log_likelihood == pytest.approx(log_likelihood)
    for actual_counts, expected_counts in zip(actual, expected):
        np.testing.assert_allclose(actual_counts, expected_counts)
