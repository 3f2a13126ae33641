"""Tests for per-fold boosted models on a small synthetic dataset with a known signal and missing values."""

from __future__ import annotations

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sessionlift.models import boosting
from sessionlift.models.matrix import (
    MISSING,
    FeatureLayout,
    assemble_features,
    training_set,
)
from sessionlift.models.settings import LEAFWISE_PRESET, TreeSettings
from sessionlift.operators.metrics import best_iteration
from sessionlift.storage.scratch import materialize
from tests.support import column

LAYOUT = FeatureLayout(["signal", "noise", "constant"])
SETTINGS = TreeSettings(rate=0.3, max_rounds=4, tree_depth=2)


@pytest.fixture(scope="module")
def rows(spark):
    """Return synthetic rows where revenue increases with ``signal`` and is highest when ``signal`` is null."""
    synthetic_df = spark.range(600).selectExpr(
        "id",
        "int(id % 3 + 1) AS fold",
        "nullif(id % 7, 0) AS signal",
        "hash(id) AS noise",
        "1 AS constant",
    )
    return materialize(
        synthetic_df.withColumn(
            "revenue", F.expr("expm1(coalesce(signal, 9) + pmod(hash(id, 1), 10) / 10)")
        )
    )


def test_assemble_features_fills_missing_values(spark):
    df = spark.createDataFrame(
        [(0, None, None), (1, math.nan, 0), (2, 2.0, 1)], "id long, x double, y long"
    )
    matrix_df = assemble_features(df, FeatureLayout(["x"]), "y", ["id"])
    assert [list(vector) for vector in column(matrix_df, "features")] == [
        [MISSING],
        [MISSING],
        [2],
    ]
    assert column(matrix_df, "label") == [0, 0, math.log(2)]


def test_features_are_independent_of_float_summation_order(spark):
    df = spark.createDataFrame(
        [(0, 0.1 + 0.2 + 0.3), (1, 0.3 + 0.2 + 0.1)], "id long, x double"
    )
    first, second = column(
        assemble_features(df, FeatureLayout(["x"]), "id", ["id"]), "features"
    )
    assert first == second


def test_longer_fit_starts_with_same_trees(rows):
    subsample_settings = replace(SETTINGS, row_share=0.5, column_share=0.5)
    with training_set(rows, LAYOUT, "revenue", ["id"], 3) as data:
        short_curve, long_curve = (
            boosting.cv_score(data, subsample_settings.limited(rounds)).mean
            for rounds in (2, 4)
        )
    assert short_curve == long_curve[:2]


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(0, 4).map(float), min_size=1), min_size=30),
    st.integers(1, 3),
)
def test_best_iteration_matches_early_stopping_round(spark, curves, patience):
    curves_df = spark.createDataFrame(
        list(enumerate(curves)), "id long, valid_rmse array<double>"
    )
    expected = [
        boosting.find_early_stop(curve, patience).best_round for curve in curves
    ]
    assert (
        column(best_iteration(curves_df, patience=patience), "best_round") == expected
    )


def test_tuned_settings_override_only_specified_fields():
    preset = LEAFWISE_PRESET.adjusted(7, {"visitor": {"tree_depth": 2}})
    assert preset.session == replace(LEAFWISE_PRESET.session, max_rounds=7)
    assert preset.visitor == replace(
        LEAFWISE_PRESET.visitor, max_rounds=7, tree_depth=2
    )


def test_fold_concurrency_is_limited_by_memory_for_binned_rows(rows):
    with training_set(rows, LAYOUT, "revenue", ["id"], 3) as data:
        assert boosting.max_concurrent_folds(data) >= 3
        assert (
            boosting.max_concurrent_folds(
                replace(data, fold_rows=dict.fromkeys([1, 2, 3], 10**10))
            )
            == 1
        )
        with data.inputs([1]) as inputs_df:
            assert (
                inputs_df.storageLevel.useDisk and not inputs_df.storageLevel.useMemory
            )
