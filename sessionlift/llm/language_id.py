"""Word-level language identification with a linear-chain conditional random field (CRF) for code-switched text."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlift.llm.arrays import (
    to_list_array,
    run_start_mask,
    lengths_to_offsets,
    lengths_to_run_ids,
)
from sessionlift.llm.chains import Lattice, sum_by_group
from sessionlift.llm.documents import (
    utf8_bytes,
    select_with_struct_fields,
    to_working_df,
)
from sessionlift.llm.shards import SHARD_BYTES, Columns, apply_shard_udf
from sessionlift.llm.words import TokenizedTexts, extend_hashes

UNDETERMINED = "und"

# Target weight count. The number of feature hash buckets shrinks as languages are added to stay within it.
_NUM_HASHED_WEIGHTS = 2**23
_FEWEST_FEATURE_BITS, _MOST_FEATURE_BITS = 10, 17
_LONGEST_GRAM, _LONGEST_AFFIX = 3, 4
_GRAM, _PREFIX, _SUFFIX, _LEXICON = np.arange(1, 5, dtype=np.uint64) << np.uint64(32)
_LEXICON_MIN_COUNT = 3
_NON_LETTER_PATTERN = regex.compile(r"[^\p{L} ]+")

_PHRASE_PATTERN = r"\S{1,64}(?:\s{1,4}\S{1,64}){0,9}"
_PHRASES_PER_DOCUMENT = 8
_PHRASES_PER_STRETCH = 3
_STRETCHES_PER_SEQUENCE = 2
_FEATURE_RATE = 0.1
_TRANSITION_RATE = 0.6
_L2_PENALTY = 1.0
_SCHEMA = "lang_pred string, score double, language_spans array<struct<start: int, end: int, lang: string>>"


@dataclass(frozen=True)
class LanguageTagger:
    """A CRF model: log weights ``features[language, bucket]`` and ``transitions[from, to]``, plus language lexicons."""

    languages: list[str]
    lexicons: list[list[str]]
    features: np.ndarray
    transitions: np.ndarray


def _normalize_words(words: TokenizedTexts) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct normalized word forms (lowercase letters only) and each word's index into them."""
    joined = (
        b" ".join([*words.vocabulary.to_pylist(), b""]).decode(errors="replace").lower()
    )
    encoded = pa.array(
        _NON_LETTER_PATTERN.sub("", joined).split(" ")
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()[words.ids]


def _extract_features(
    forms: pa.Array, tagger: LanguageTagger
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of form indices and hash buckets for character n-gram, affix and lexicon features."""
    code_points = np.frombuffer("".join(forms.to_pylist()).encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(forms).to_numpy()
    offsets = lengths_to_offsets(lengths)
    char_form_ids = lengths_to_run_ids(lengths)
    ngram_hashes = np.zeros(len(code_points), np.uint64)
    features = []
    for size in range(1, _LONGEST_AFFIX + 1):
        last_chars = code_points[size - 1 :]
        ngram_hashes = extend_hashes(ngram_hashes[: len(last_chars)], last_chars)
        eligible_ids = np.flatnonzero(lengths >= size)
        features.append(
            (eligible_ids, extend_hashes(ngram_hashes[offsets[eligible_ids]], _PREFIX))
        )
        features.append(
            (
                eligible_ids,
                extend_hashes(ngram_hashes[offsets[eligible_ids + 1] - size], _SUFFIX),
            )
        )
        if size <= _LONGEST_GRAM:
            ngram_starts = np.flatnonzero(
                char_form_ids[: len(ngram_hashes)] == char_form_ids[size - 1 :]
            )
            features.append(
                (
                    char_form_ids[ngram_starts],
                    extend_hashes(ngram_hashes[ngram_starts], _GRAM),
                )
            )
    for language_id, lexicon in enumerate(tagger.lexicons):
        matched_ids = np.flatnonzero(
            pc.is_in(forms, pa.array(lexicon, pa.string())).to_numpy(
                zero_copy_only=False
            )
        )
        features.append(
            (
                matched_ids,
                extend_hashes(
                    np.full(len(matched_ids), language_id, np.uint64), _LEXICON
                ),
            )
        )
    form_ids, hashes = map(np.concatenate, zip(*features))
    return form_ids, (hashes >> (65 - tagger.features.shape[1].bit_length())).astype(
        np.intp
    )


def _build_lattice(
    tagger: LanguageTagger,
    features: tuple[np.ndarray, np.ndarray],
    num_forms: int,
    ids: np.ndarray,
    lengths: np.ndarray,
) -> Lattice:
    form_ids, buckets = features
    scores = np.stack(
        [
            np.bincount(form_ids, weights[buckets], num_forms)
            for weights in tagger.features
        ]
    )
    start = np.ones(len(tagger.languages))
    return Lattice(
        start,
        np.exp(tagger.transitions),
        np.exp(scores - scores.max(axis=0)),
        ids,
        lengths,
    )


def _sample_phrases(docs: DataFrame, sample_size: int) -> pa.Table:
    """Sample distinct phrases by hash from anywhere in the texts, with an equal quota per language."""
    has_letter = F.col("text").rlike(r"\p{L}")
    labeled_df = docs.select(F.col("lang").cast("string"), "text").filter(
        F.col("lang").isNotNull() & has_letter
    )
    doc_counts = (
        labeled_df.groupBy("lang").agg(F.approx_count_distinct("text")).collect()
    )
    if not doc_counts:
        return pa.table({"lang": [UNDETERMINED], "text": [b""]})
    quota = max(sample_size // len(doc_counts), 1)
    docs_per_language = max(quota // _PHRASES_PER_DOCUMENT, 64)
    strides = F.create_map(
        *(
            F.lit(value)
            for lang, count in doc_counts
            for value in (lang, max(count // docs_per_language, 1))
        )
    )
    sampled_docs = labeled_df.filter(
        F.pmod(F.xxhash64("text", "lang"), strides[F.col("lang")]) == 0
    )
    phrases_df = sampled_docs.select(
        "lang",
        F.explode(F.regexp_extract_all("text", F.lit(_PHRASE_PATTERN), 0)).alias(
            "text"
        ),
    )
    hash_rank = (
        F.row_number()
        .over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text"))
        .alias("draw")
    )
    sample_df = (
        phrases_df.filter(has_letter)
        .distinct()
        .select("lang", utf8_bytes(), hash_rank)
        .filter(F.col("draw") <= quota)
    )
    return sample_df.toArrow().sort_by([("lang", "ascending"), ("draw", "ascending")])


def _mix_language_phrases(phrases: pa.Table, seed: int) -> pa.Table:
    """Shuffle language-sorted phrases in small blocks to simulate code-switching."""
    block_ids = np.arange(len(phrases)) // _PHRASES_PER_STRETCH
    permutation = np.random.default_rng(seed).permutation(block_ids[-1] + 1)
    return phrases.take(np.argsort(permutation[block_ids], kind="stable"))


class _TrainingSample(NamedTuple):
    """Concatenated training sequences, with each word's form index in ``ids`` and language index in ``labels``."""

    features: tuple[np.ndarray, np.ndarray]
    forms: int
    ids: np.ndarray
    labels: np.ndarray
    lengths: np.ndarray


def _compute_gradients(
    tagger: LanguageTagger, sample: _TrainingSample
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the conditional log-likelihood with respect to the feature and transition weights."""
    (form_ids, buckets), num_forms, ids, labels, lengths = sample
    positions, marginals, expected_transitions = _build_lattice(
        tagger, sample.features, num_forms, ids, lengths
    ).posteriors()
    form_grad = -sum_by_group(ids[positions], marginals, num_forms)
    transition_grad = -expected_transitions
    transition_positions = np.flatnonzero(~run_start_mask(lengths_to_run_ids(lengths)))
    np.add.at(form_grad, (labels, ids), 1)
    np.add.at(
        transition_grad,
        (labels[transition_positions - 1], labels[transition_positions]),
        1,
    )
    num_buckets = tagger.features.shape[1]
    return (
        np.stack(
            [np.bincount(buckets, row[form_ids], num_buckets) for row in form_grad]
        ).astype(float),
        transition_grad,
    )


def fit_language_tagger(
    docs: DataFrame, sample_phrases: int = 10_000, iterations: int = 30, seed: int = 0
) -> LanguageTagger:
    """Train a tagger on the ``text`` and ``lang`` columns, using at most ``sample_phrases`` phrases of up to ten words.

    Each document has a single label, so phrases from different languages are concatenated into synthetic code-switched
    sequences, whose conditional likelihood is maximized with AdaGrad. Rows with a null ``lang`` or no letters are
    skipped, and duplicates count once. If no training data remains, the only language is ``und``. Any number of
    languages is supported; the sample is split equally between them, with at least one phrase each.
    """
    phrases = _mix_language_phrases(_sample_phrases(docs, sample_phrases), seed)
    languages, labels = np.unique(
        np.array(phrases["lang"].to_pylist(), object), return_inverse=True
    )
    words = TokenizedTexts(phrases["text"])
    (forms, ids), labels, num_languages = (
        _normalize_words(words),
        np.repeat(labels, words.counts),
        len(languages),
    )
    sequence_ids = np.arange(len(phrases)) // (
        _PHRASES_PER_STRETCH * _STRETCHES_PER_SEQUENCE
    )
    lengths = np.bincount(sequence_ids, words.counts).astype(np.int64)

    form_counts = [
        Counter(forms.take(ids[labels == label]).to_pylist())
        for label in range(num_languages)
    ]
    lexicons = [
        [form for form, count in counts.items() if form and count >= _LEXICON_MIN_COUNT]
        for counts in form_counts
    ]
    num_buckets = 2 ** min(
        max(
            (_NUM_HASHED_WEIGHTS // num_languages).bit_length() - 1,
            _FEWEST_FEATURE_BITS,
        ),
        _MOST_FEATURE_BITS,
    )
    tagger = LanguageTagger(
        list(languages),
        lexicons,
        np.zeros((num_languages, num_buckets)),
        np.zeros((num_languages, num_languages)),
    )
    sample = _TrainingSample(
        _extract_features(forms, tagger), len(forms), ids, labels, lengths
    )

    parameters = (tagger.features, tagger.transitions)
    learning_rates = (_FEATURE_RATE, _TRANSITION_RATE)
    accumulators = [np.full_like(weights, 1e-8) for weights in parameters]
    for _ in range(iterations):
        for weights, gradient, accumulator, learning_rate in zip(
            parameters, _compute_gradients(tagger, sample), accumulators, learning_rates
        ):
            gradient -= _L2_PENALTY * weights
            accumulator += gradient**2
            weights += learning_rate * gradient / np.sqrt(accumulator)
    return tagger


def _tag_shard(shard: pa.RecordBatch, tagger: LanguageTagger) -> Columns:
    words = TokenizedTexts(shard["text"])
    language_names = pa.array([*tagger.languages, UNDETERMINED])
    (forms, ids), text_ids = _normalize_words(words), lengths_to_run_ids(words.counts)
    lattice = _build_lattice(
        tagger, _extract_features(forms, tagger), len(forms), ids, words.counts
    )
    positions, marginals, _ = lattice.posteriors()
    labels = np.empty(len(ids), np.int64)
    labels[positions] = marginals.argmax(axis=0)

    marginals *= (pc.utf8_length(forms).to_numpy() > 0)[ids[positions]]
    expected_counts = sum_by_group(text_ids[positions], marginals, len(shard))
    predicted = language_names.take(
        np.where(
            expected_counts.any(axis=0),
            expected_counts.argmax(axis=0),
            len(tagger.languages),
        )
    )
    scores = expected_counts.max(axis=0) / np.maximum(expected_counts.sum(axis=0), 1)

    starts = np.flatnonzero(run_start_mask(labels) | run_start_mask(text_ids))
    ends = starts + np.diff(starts, append=len(ids))
    text_offsets = words.bounds[text_ids[starts]]
    fields = {
        "start": starts - text_offsets,
        "end": ends - text_offsets,
        "lang": language_names.take(labels[starts]),
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return {
        "lang_pred": predicted,
        "score": pc.if_else(pc.equal(predicted, UNDETERMINED), 0.0, scores),
        "language_spans": to_list_array(
            spans, np.bincount(text_ids[starts], minlength=len(shard))
        ),
    }


def identify_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Predict each document's languages from ``text`` alone by running forward-backward over all of its words.

    Adds ``lang_pred`` (the language with the largest expected fraction of the words that contain a letter), ``score``
    (that fraction) and ``language_spans`` (half-open ranges of zero-based word indices, each with the most likely
    language of its words). A text that is null or has no letters gets ``und`` with score 0. Ties are broken by language
    name. Rows are labeled independently, without a shuffle. See :mod:`sessionlift.llm` for handling of other columns.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(vars(tagger))
    # Lattice memory grows with words times languages, so use smaller shards when there are many languages.
    shard_bytes = SHARD_BYTES * 4 // max(len(tagger.languages), 4)
    predictions = apply_shard_udf(
        lambda shard: _tag_shard(shard, LanguageTagger(**broadcast_tagger.value)),
        _SCHEMA,
        shard_bytes,
        text=utf8_bytes(),
    )
    return select_with_struct_fields(docs, to_working_df(docs), predictions)
