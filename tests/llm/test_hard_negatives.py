from __future__ import annotations

import math
from itertools import chain, islice, repeat

import numpy as np
import pytest

from sessionlift.llm.hard_negatives import (
    MiningConfig,
    mine_hard_negatives,
    encode_sort_key,
    mine_sorted_pairs,
)
from sessionlift.storage.scratch import create_small_df
from tests.llm.embeddings import (
    INVALID_EMBEDDINGS,
    clustered,
    create_embeddings_df,
    build_embedding_rows,
)


def brute_force_hard_negatives(rows, anchor_ids, config, scale):
    quantized = {
        vec_id: ([math.floor(scale * value) for value in vector], label)
        for vec_id, vector, label in rows
    }
    for anchor_id in anchor_ids:
        anchor_vector, label = quantized[anchor_id]
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor_vector, quantized[vec_id][0])), vec_id)
            for vec_id in quantized
            if vec_id != anchor_id
        )
        for negated_positive_score, positive_id in [
            pair for pair in ranked if quantized[pair[1]][1] == label
        ][: config.positives]:
            low, high = (
                -negated_positive_score * config.min_percent,
                -negated_positive_score * config.max_percent,
            )
            candidates = [
                (vec_id, -negated_score)
                for negated_score, vec_id in ranked
                if quantized[vec_id][1] != label and low <= -100 * negated_score <= high
            ]
            for rank, (negative_id, score) in enumerate(
                candidates[: config.negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, -negated_positive_score, score


def make_small_integer_embeddings():
    """Build rows with many ties and duplicates, non-positive scores, negative IDs, short vectors and a singleton label."""
    vectors = np.random.default_rng(3).integers(-1, 2, (150, 3)).astype(float)
    vectors[::3] = vectors[0]
    rows = [
        (vec_id - 40, vector, label)
        for vec_id, vector, label in build_embedding_rows(vectors, labels=23)
    ]
    return [*rows, (500, [], 1), (502, [1.0], 2), (504, [1.0, 1.0, 1.0], 99)]


@pytest.mark.parametrize(
    ("rows", "rule", "scale", "block_rows"),
    [
        (build_embedding_rows(clustered(4, 300, 8, 5, 0.7)), MiningConfig(), 256, 8192),
        (make_small_integer_embeddings(), MiningConfig(4, 2, 30, 100), 1, 64),
        (
            build_embedding_rows(clustered(5, 40, 4, 2, 0.7)),
            MiningConfig(),
            2**29,
            8192,
        ),
    ],
    ids=["one tile", "ties in many tiles", "scores beyond a double"],
)
def test_mined_rows_match_brute_force(spark, rows, rule, scale, block_rows):
    invalid_rows = [
        *INVALID_EMBEDDINGS,
        (None, rows[0][1], 0),
        (9010, rows[0][1], None),
    ]
    embeddings_df = create_embeddings_df(spark, rows + rows[:9] + invalid_rows)
    mined_df = mine_hard_negatives(
        embeddings_df, embeddings_df.filter("vec_id % 2 = 0"), rule, scale, block_rows
    )
    expected = sorted(
        brute_force_hard_negatives(
            rows, [row[0] for row in rows if row[0] % 2 == 0], rule, scale
        )
    )
    assert sorted(map(tuple, mined_df.collect())) == expected != []


def test_keys_sort_by_anchor_score_desc_and_id_and_are_consumed_lazily(spark):
    pairs = [
        (-(2**63), 0, 0),
        (-1, 5, 2**62),
        (-1, -7, 0),
        (-1, 7, 0),
        (-1, 0, -3),
        (4, 9, 100),
        (4, 1, 80),
    ]
    pairs_df = create_small_df(spark, pairs, "anchor_id long, vec_id long, score long")
    positive_keys, negative_keys = zip(
        *pairs_df.select(encode_sort_key(False), encode_sort_key(True)).collect()
    )
    assert list(positive_keys) == sorted(positive_keys)
    infinite_keys = chain([positive_keys[-2]], repeat(negative_keys[-1]))
    assert list(islice(mine_sorted_pairs(infinite_keys, MiningConfig()), 2)) == [
        (4, 9, 1, 1, 100, 80),
        (4, 9, 2, 1, 100, 80),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        mine_hard_negatives(
            create_embeddings_df(spark, []),
            create_embeddings_df(spark, INVALID_EMBEDDINGS),
        ).collect()
        == []
    )


def test_config_rejects_max_percent_above_100():
    with pytest.raises(ValueError):
        MiningConfig(max_percent=101)
