"""Tests for incremental boosting in chunks: no tree is refitted, and results match a single uninterrupted fit."""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from sessionlift.models import boosting
from sessionlift.models.chunks import FitCheckpoint
from sessionlift.models.matrix import (
    MISSING,
    FeatureLayout,
    assemble_features,
    training_set,
)
from sessionlift.models.settings import TreeSettings
from sessionlift.operators.encoders import fold_totals, held_out_mean_sql
from sessionlift.operators.joins import BROADCAST_BYTES_CONF
from sessionlift.session import using_settings
from sessionlift.storage.scratch import materialize, rolling_scope
from sessionlift.storage.tables import Table
from tests.support import get_physical_plan

LAYOUT = FeatureLayout(["signal", "noise", "constant"])
SETTINGS = TreeSettings(rate=0.9, patience=2, tree_depth=1)
TWO_CHUNK_SETTINGS = replace(SETTINGS, rate=0.3, patience=1, max_rounds=3)


@pytest.fixture(scope="module")
def rows(spark):
    """Return a noisy step function that needs several decision stumps to fit; later stumps can only overfit."""
    synthetic_df = spark.range(400).selectExpr(
        "id",
        "int(id % 2 + 1) AS fold",
        "nullif(id % 5, 0) AS signal",
        "hash(id) % 1000 AS noise",
        "1 AS constant",
    )
    return materialize(
        synthetic_df.withColumn(
            "revenue", F.expr("expm1(coalesce(signal, 0) + pmod(hash(id, 1), 97) / 20)")
        )
    )


@pytest.fixture
def fitted_trees(monkeypatch):
    """Record the seed of every tree MLlib is asked to fit. Seeds are unique per round within a fold."""
    seeds, original_fit = [], GBTRegressor._fit

    def fit_spy(estimator, dataset):
        seeds.extend(
            range(estimator.getSeed(), estimator.getSeed() + estimator.getMaxIter())
        )
        return original_fit(estimator, dataset)

    monkeypatch.setattr(GBTRegressor, "_fit", fit_spy)
    return seeds


def get_expected_seeds(stop_rounds, skipped_rounds=0):
    return sorted(
        2**fold + round_index
        for fold, stop_round in enumerate(stop_rounds)
        for round_index in range(skipped_rounds, stop_round)
    )


def test_early_stopping_ends_all_folds_at_same_round_without_refitting_trees(
    rows, fitted_trees
):
    with training_set(rows, LAYOUT, "revenue", ["id"], 2) as data:
        result = boosting.cv_score(data, replace(SETTINGS, rate=0.5))
    stop_round = result.best_round + SETTINGS.patience
    assert 2 * SETTINGS.patience < stop_round == len(result.mean) < 30
    assert result.score == min(result.mean)
    assert sorted(fitted_trees) == get_expected_seeds([stop_round, stop_round])


def test_incremental_fit_matches_single_fit(rows):
    settings = replace(SETTINGS, rate=0.3, patience=1, max_rounds=5, row_share=0.8)
    with training_set(rows, LAYOUT, "revenue", ["id"], 2) as data:
        incremental_fit = boosting.fit_boosted_folds(data, settings)[0]
        reference_model = settings.estimator(200, seed=1).fit(
            data.matrix.filter("fold != 1")
        )
        expected_rmses = np.sqrt(
            reference_model.evaluateEachIteration(
                data.matrix.filter("fold = 1"), "squared"
            )
        )
    assert incremental_fit.valid == pytest.approx(list(expected_rmses), rel=1e-12)
    assert incremental_fit.model.treeWeights == reference_model.treeWeights


@contextmanager
def power_cut_after_one_chunk():
    original_record = FitCheckpoint.record

    def record_and_raise(checkpoint, chunks):
        original_record(checkpoint, chunks)
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="power cut"
    ):
        patch.setattr(FitCheckpoint, "record", record_and_raise)
        yield


def test_residuals_are_joined_without_shuffle(rows, no_broadcast, fixed_tasks):
    with training_set(rows, LAYOUT, "revenue", ["id"], 2) as data:
        with data.inputs([1, 2]) as initial_df:
            residuals_df = data.store_residuals(initial_df, [2])
        assert residuals_df.columns == ["id", "residual_2"]
        with data.inputs([2], residuals_df) as continued_df:
            assert "SortMergeJoin" in get_physical_plan(
                continued_df
            ) and "Exchange" not in get_physical_plan(continued_df)


def test_rolling_scope_retains_only_latest_step_tables(spark):
    with rolling_scope(spark) as step:
        tables = [spark.range(3)]
        for _ in range(2):
            with step():
                tables.append(materialize(tables[-1]))
        assert tables[2].count() == 3
        with pytest.raises(Exception, match="FILE_NOT_EXIST"):
            tables[1].collect()


def test_totals_hold_two_values_per_category_and_fold(spark):
    df = spark.range(200).selectExpr(
        "id", "int(id % 10 + 1) AS fold", "id % 3 AS code", "id AS revenue"
    )
    layout = FeatureLayout([], ["code"], 10, ["id"])
    totals_df = materialize(fold_totals(df, ["code"], F.col("revenue"), range(1, 11)))
    matrix_df = assemble_features(
        layout.with_totals(df, totals_df), layout, "revenue", ["id", "fold"]
    ).filter("id = 14")
    row = matrix_df.select("totals", *layout.vectors([3])).first()
    assert np.shape(row.totals) == (1, 20)
    assert row.features_3[0] == pytest.approx(
        np.mean([n for n in range(2, 200, 3) if n % 10 + 1 not in (3, 5)])
    )


def test_out_of_fold_means_use_single_udf_call_and_match_sql(spark):
    df = spark.range(120).selectExpr(
        "id",
        "int(nullif(id % 4, 0)) AS fold",
        "nullif(id % 7, 0) AS a",
        "id div 2 AS b",
    )
    layout = FeatureLayout([], ["a", "b"], 3, ["id"])
    folds = [1, 2, 3]
    totals_df = materialize(
        fold_totals(df.filter("id < 100"), ["a", "b"], F.log1p("id"), folds)
    )
    matrix_df = assemble_features(
        layout.with_totals(df, totals_df), layout, "id", ["id", "fold"]
    )
    mean_exprs = (
        f"transform(totals, own -> float({held_out_mean_sql('own', folds, 'fold', fold)}))"
        for fold in folds
    )
    for row in matrix_df.select(
        *layout.vectors(folds), *map(F.expr, mean_exprs)
    ).collect():
        assert list(map(list, row[:3])) == [
            [MISSING if mean is None else mean for mean in fold_means]
            for fold_means in row[3:]
        ]
    plan = get_physical_plan(matrix_df.select(*layout.vectors(folds)))
    assert plan.count("divide(") == 1 and "lambdafunction" not in plan


@pytest.fixture(scope="module")
def coded(spark):
    """Return rows with a low-cardinality and a long-tailed categorical column, plus fold totals for the first 100."""
    columns = [
        "int(id % 3 + 1) AS fold",
        "nullif(id % 7, 0) AS a",
        "IF(id < 40, NULL, id div 4) AS b",
    ]
    df = materialize(spark.range(120).selectExpr("id", *columns))
    return df, materialize(
        fold_totals(df.filter("id < 100"), ["a", "b"], F.log1p("id"), [1, 2, 3])
    )


@pytest.mark.parametrize("limit", ["0", "1500", "1000000"])
def test_category_totals_are_not_materialized_or_shuffled_with_rows(
    spark, coded, fixed_tasks, limit
):
    (df, totals_df), layout = coded, FeatureLayout([], ["a", "b"], 3, ["id"])
    with using_settings(
        spark,
        {BROADCAST_BYTES_CONF: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        features_df = assemble_features(
            layout.with_totals(df, totals_df), layout, "id", ["id", "fold"]
        )
        features_df = features_df.select("id", *layout.vectors([2, 3]))
        assert (
            "divide(look_up(" in get_physical_plan(features_df)
            and get_physical_plan(features_df).count("ArrowEvalPython") == 1
        )
        with training_set(df, layout, "id", ["id"], 3, totals_df) as data:
            with data.inputs([2, 3]) as initial_df:
                residuals_df = data.store_residuals(initial_df, [2, 3])
            with data.inputs([2, 3], residuals_df) as continued_df:
                assert get_physical_plan(continued_df).count(
                    "ArrowEvalPython"
                ) == 1 and "Exchange" not in get_physical_plan(continued_df)
                feature_rows = (
                    continued_df.select(features_df.columns).orderBy("id").collect()
                )
    assert feature_rows == features_df.orderBy("id").collect()
    input_rows = df.orderBy("id").collect()
    for row, actual in zip(input_rows, feature_rows, strict=True):
        out_of_fold_rows = [
            other for other in input_rows[:100] if other.fold not in (2, row.fold)
        ]
        labels_by_feature = [
            [
                np.log1p(other.id)
                for other in out_of_fold_rows
                if other[name] == row[name]
            ]
            for name in "ab"
        ]
        assert list(actual.features_2) == pytest.approx(
            [np.mean(labels) if labels else MISSING for labels in labels_by_feature]
        )
