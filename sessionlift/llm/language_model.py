"""Train a hidden Markov language model on a full corpus with Baum-Welch and score texts by their likelihood."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlift.llm.arrays import to_list_array, lengths_to_offsets, lengths_to_run_ids
from sessionlift.llm.chains import Lattice, sum_by_group
from sessionlift.llm.documents import utf8_bytes, select_with_results, to_working_df
from sessionlift.llm.shards import Columns, map_shards, apply_shard_udf
from sessionlift.llm.steps import stored_steps
from sessionlift.llm.words import TokenizedTexts
from sessionlift.storage.scratch import materialize

_END_TOKEN = b""
_MIN_EMITTED_COUNT = 3
_PSEUDO_COUNT = 0.05
_INITIAL_SELF_TRANSITION_PROB = 0.9
_SCORED_SCHEMA = (
    "n_tokens long, n_frequent long, n_pooled long, chain_log double, frequent_log double, pooled_log double, "
    "rare array<binary>"
)


class HmmParameters(NamedTuple):
    """HMM probabilities or expected counts: ``start[state]``, ``transition[from, to]``, ``emission[state, symbol]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """An HMM language model in which each of the most frequent words has its own emission symbol.

    All other words are pooled into the last symbol, whose probability is split by their add-one smoothed counts.
    ``frequent`` is a size-bounded broadcast table of words and counts in descending count order, and ``rare`` holds the
    remaining words. ``log_likelihoods`` records the log-likelihood of the training symbols before each iteration.
    """

    parameters: HmmParameters
    frequent: Broadcast
    rare: DataFrame
    tokens: int
    distinct_tokens: int
    log_likelihoods: list[float]


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize ``texts`` and return the vocabulary, each token's vocabulary index and the token count per text."""
    words = TokenizedTexts(texts, lower=True)
    vocabulary = pa.concat_arrays(
        [words.vocabulary.cast(pa.binary()), pa.array([_END_TOKEN])]
    )
    return (
        vocabulary,
        np.insert(words.ids, words.bounds[1:], len(words.vocabulary)),
        words.counts + 1,
    )


def _lookup_word_ranks(vocabulary: pa.Array, frequent_words: pa.Table) -> np.ndarray:
    """Return each word's row index in ``frequent_words``, or ``len(frequent_words)`` if it is missing."""
    if len(frequent_words) <= len(vocabulary):
        return (
            pc.index_in(vocabulary, frequent_words["word"])
            .fill_null(len(frequent_words))
            .to_numpy()
        )
    # Building the hash table costs more than probing it, so build it from the smaller side.
    ranks = np.full(len(vocabulary) + 1, len(frequent_words), np.int32)
    ranks[
        pc.index_in(frequent_words["word"], vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
    ] = np.arange(len(frequent_words))
    return ranks[:-1]


def _count_tokens(texts_df: DataFrame) -> DataFrame:
    def count_shard(shard: pa.RecordBatch) -> Columns:
        vocabulary, ids, _ = _tokens(shard["text"])
        return {"word": vocabulary, "seen": np.bincount(ids)}

    return (
        map_shards(texts_df, count_shard, "word binary, seen long")
        .groupBy("word")
        .agg(F.sum("seen").alias("seen"))
    )


def _encode_symbol_sequences(
    texts_df: DataFrame, frequent_words: Broadcast, pooled_symbol: int
) -> DataFrame:
    """Encode texts as symbol sequences, one row per shard, to avoid tokenizing them again in every iteration."""

    def encode_shard(shard: pa.RecordBatch) -> Columns:
        vocabulary, ids, lengths = _tokens(shard["text"])
        symbols = _lookup_word_ranks(
            vocabulary, frequent_words.value[:pooled_symbol]
        ).astype(np.min_scalar_type(pooled_symbol))[ids]
        return {"symbols": [symbols.tobytes()], "lengths": [lengths.tobytes()]}

    return map_shards(texts_df, encode_shard, "symbols binary, lengths binary")


def _init_parameters(
    symbol_counts: np.ndarray, states: int, seed: int
) -> HmmParameters:
    """Initialize with high self-transition probabilities and randomly perturbed word counts.

    This lets the states specialize by language and topic within a few iterations.
    """
    noise = np.random.default_rng(seed).exponential(size=(states, len(symbol_counts)))
    emission = (symbol_counts + 1) * (noise + _PSEUDO_COUNT)
    transition = (
        _INITIAL_SELF_TRANSITION_PROB * np.eye(states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / states
    )
    return HmmParameters(
        np.full(states, 1 / states),
        transition,
        emission / emission.sum(axis=1, keepdims=True),
    )


def _expectation_step(
    sequences_df: DataFrame, parameters: HmmParameters
) -> tuple[HmmParameters, float]:
    """Return the expected counts and log-likelihood. Each task pre-aggregates its counts before Spark sums them."""
    num_states, num_symbols = parameters.emission.shape
    broadcast_params = sequences_df.sparkSession.sparkContext.broadcast(
        tuple(parameters)
    )
    state_columns = [f"state_{state}" for state in range(num_states)]
    split_indices = [1, 2, 2 + num_states]
    num_rows = 2 + num_states + num_symbols

    def accumulate_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = np.zeros((num_rows, num_states))
        log_likelihood, start, transition, emission = np.split(stats, split_indices)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            observed = np.frombuffer(
                shard["symbols"], np.min_scalar_type(num_symbols - 1)
            )
            lengths = np.frombuffer(shard["lengths"], np.int64)
            lattice = Lattice(*broadcast_params.value, observed, lengths)
            positions, marginals, expected_transitions = lattice.posteriors()
            log_likelihood += lattice.log_totals.sum()
            start += marginals[
                :, np.isin(positions, lengths_to_offsets(lengths), kind="table")
            ].sum(axis=1)
            transition += expected_transitions
            emission += sum_by_group(observed[positions], marginals, num_symbols).T
            del lattice, marginals
        nonzero_rows = np.flatnonzero(stats.any(axis=1))
        yield pa.RecordBatch.from_pydict(
            {"entry": nonzero_rows, **dict(zip(state_columns, stats[nonzero_rows].T))}
        )

    partial_counts_df = sequences_df.mapInArrow(
        accumulate_counts,
        ", ".join(["entry long", *(f"{name} double" for name in state_columns)]),
    )
    totals = (
        partial_counts_df.groupBy("entry")
        .agg(*(F.sum(name).alias(name) for name in state_columns))
        .toArrow()
    )
    broadcast_params.destroy()
    stats = np.zeros((num_rows, num_states))
    stats[totals["entry"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in state_columns]
    )
    log_likelihood, start, transition, emission = np.split(stats, split_indices)
    return HmmParameters(start[0], transition, emission.T), float(log_likelihood[0, 0])


def _maximization_step(counts: HmmParameters) -> HmmParameters:
    smoothed = (np.ascontiguousarray(table) + _PSEUDO_COUNT for table in counts)
    return HmmParameters(
        *(table / table.sum(axis=-1, keepdims=True) for table in smoothed)
    )


def fit_language_model(
    docs: DataFrame,
    states: int = 8,
    iterations: int = 5,
    emitted_words: int = 30_000,
    broadcast_words: int = 250_000,
    seed: int = 0,
) -> LanguageModel:
    """Train an HMM language model on every token in ``docs``.

    Each text is split on ASCII whitespace, has A-Z lowercased and gets one end token. All words are counted, and up to
    ``emitted_words`` of the most frequent get their own emission probability in each state. Up to ``broadcast_words``
    are looked up in memory and the rest with a join, which does not affect scores. A null or empty text contributes
    only an end token, duplicate rows count every time, and empty input yields a model with an empty vocabulary.
    """
    if broadcast_words < emitted_words:
        raise ValueError("The emitted words must be among the broadcast ones")
    spark = docs.sparkSession
    texts_df = docs.select(utf8_bytes())
    with stored_steps(spark) as persist:
        counts_df = persist(_count_tokens(texts_df))
        # Safe to collect: N tokens have fewer than sqrt(2 N) distinct word counts.
        histogram = (
            counts_df.groupBy("seen")
            .count()
            .toArrow()
            .sort_by([("seen", "descending")])
        )
        frequencies = histogram["seen"].to_numpy()
        words_per_frequency = histogram["count"].to_numpy()
        rare_threshold, pooled_threshold = (
            int(frequencies[np.cumsum(words_per_frequency) > limit].max(initial=0))
            for limit in (broadcast_words, emitted_words)
        )
        top_words = counts_df.filter(F.col("seen") > rare_threshold).toArrow()
        top_words = top_words.sort_by(
            [("seen", "descending"), ("word", "ascending")]
        ).combine_chunks()
        frequent_words = spark.sparkContext.broadcast(top_words)
        top_counts = top_words["seen"].to_numpy()
        num_tokens = int(frequencies @ words_per_frequency)
        emitted_counts = top_counts[
            top_counts >= max(pooled_threshold + 1, _MIN_EMITTED_COUNT)
        ]

        sequences_df = materialize(
            _encode_symbol_sequences(texts_df, frequent_words, len(emitted_counts))
        )
        parameters, log_likelihoods = (
            _init_parameters(
                np.append(emitted_counts, num_tokens - emitted_counts.sum()),
                states,
                seed,
            ),
            [],
        )
        for _ in range(iterations):
            expected_counts, log_likelihood = _expectation_step(
                sequences_df, parameters
            )
            parameters = _maximization_step(expected_counts)
            log_likelihoods.append(log_likelihood)
    rare_df = counts_df.filter(F.col("seen") <= rare_threshold)
    return LanguageModel(
        parameters,
        frequent_words,
        rare_df,
        num_tokens,
        int(words_per_frequency.sum()),
        log_likelihoods,
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with ``score``, the exact log10 probability of its tokens summed over all state paths.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and ``base_score`` (the log10
    probability under an add-one smoothed unigram model). Both models treat all unseen words as a single unknown word.
    A null or empty text is scored as just its end token. Document IDs are not used. See :mod:`sessionlift.llm` for
    handling of duplicate rows and other columns.
    """
    spark = docs.sparkSession
    frequent_words = model.frequent
    broadcast_params = spark.sparkContext.broadcast(tuple(model.parameters))
    pooled_symbol = model.parameters.emission.shape[1] - 1

    def score_shard(shard: pa.RecordBatch) -> Columns:
        vocabulary, ids, lengths = _tokens(shard["text"])
        ranks = _lookup_word_ranks(vocabulary, frequent_words.value)[ids]
        text_ids = lengths_to_run_ids(lengths)
        log_counts = np.log10(
            np.append(frequent_words.value["seen"].to_numpy(), 0) + 1
        )[ranks]
        is_pooled = ranks >= pooled_symbol
        is_rare = ranks == len(frequent_words.value)
        n_rare = np.bincount(text_ids[is_rare], minlength=len(lengths))
        return {
            "n_tokens": lengths,
            "n_frequent": lengths - n_rare,
            "n_pooled": np.bincount(text_ids, is_pooled),
            "chain_log": Lattice(
                *broadcast_params.value, np.minimum(ranks, pooled_symbol), lengths
            ).log_totals
            / math.log(10),
            "frequent_log": np.bincount(text_ids, log_counts),
            "pooled_log": np.bincount(text_ids, log_counts * is_pooled),
            "rare": to_list_array(vocabulary.take(ids[is_rare]), n_rare),
        }

    with stored_steps(spark) as persist:
        scored_df = to_working_df(docs).withColumn(
            "part", apply_shard_udf(score_shard, _SCORED_SCHEMA, text=utf8_bytes())
        )
        scored_df = scored_df.select(
            "*", "part.*", F.monotonically_increasing_id().alias("row")
        )
        scored_df = materialize(scored_df.drop("text", "part"))
        known_rare_df = scored_df.select("row", F.explode("rare").alias("word")).join(
            model.rare, "word"
        )
        rare_totals_df = known_rare_df.groupBy("row").agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("seen") + 1)).alias("rare_log"),
        )
        scored_df = persist(
            scored_df.drop("rare")
            .join(rare_totals_df, "row", "left")
            .fillna(0, ["n_rare", "rare_log"])
        )

    total_mass = model.tokens + model.distinct_tokens + 1
    pooled_mass = total_mass - int(
        (frequent_words.value["seen"].to_numpy()[:pooled_symbol] + 1).sum()
    )
    pooled_log_prob = (
        F.col("pooled_log")
        + F.col("rare_log")
        - F.col("n_pooled") * math.log10(pooled_mass)
    )
    results = {
        "n_tokens": F.col("n_tokens"),
        "n_known": F.col("n_frequent") + F.col("n_rare"),
        "train_tokens": F.lit(model.tokens).cast("long"),
        "base_score": F.col("frequent_log")
        + F.col("rare_log")
        - F.col("n_tokens") * math.log10(total_mass),
        "score": F.col("chain_log") + pooled_log_prob,
    }
    return select_with_results(docs, scored_df, results)
