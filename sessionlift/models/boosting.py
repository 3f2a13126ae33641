"""Train one gradient-boosted model per fold with early stopping. Each tree is trained once, as a distributed fit.

Folds advance together, one chunk of rounds at a time. MLlib's booster does not support warm starts, so it fits only the
first chunk. The residuals are then stored as a narrow table, and later trees are fitted to them exactly as the booster
would have done. Later chunks contain only rounds that are certain to be needed given the early-stopping patience.

MLlib re-reads and re-bins the rows for every fold, so the folds of a large training set share a single
:class:`~sessionlift.models.shared_fit.SharedFit` instead.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from itertools import count
from statistics import fmean
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlift.models.chunks import (
    TreeChunk,
    FitCheckpoint,
    run_folds_concurrently,
    truncate_model,
    concat_models,
    with_predictions,
)
from sessionlift.models.matrix import TrainingSet, residual_name
from sessionlift.models.settings import TreeSettings
from sessionlift.models.shared_fit import SharedFit
from sessionlift.session import storage_memory_bytes
from sessionlift.storage.scratch import cached, rolling_scope

logger = logging.getLogger(__name__)

_TASKS_IN_FLIGHT_PER_CORE = 10
_BINNED_CELL_BYTES = 4
_BINNED_ROW_BYTES = 80
_BINNED_MEMORY_SHARE = 0.7
# The booster bins the features once for all its trees, so a long first chunk is usually cheaper.
_FIRST_CHUNK_PATIENCE_MULTIPLIER = 2
_MAX_LATER_CHUNK_ROUNDS = 50


class EarlyStoppingResult(NamedTuple):
    """The best round of an error curve, and whether the patience was exhausted before the curve ended."""

    best_round: int
    out_of_patience: bool


class FoldResult(NamedTuple):
    """A fold's ``model`` at its stopping round, with its validation and training errors after each round."""

    model: GBTRegressionModel
    valid: list[float]
    train: list[float]
    best_round: int
    stop_round: int


@dataclass(frozen=True)
class CrossValidationResult:
    """Per-round validation and training errors for each fold, and the mean validation error across folds."""

    valid: list[list[float]]
    train: list[list[float]]
    mean: list[float]
    best_round: int

    @property
    def score(self) -> float:
        """The mean validation error at the best round shared by all folds."""
        return self.mean[self.best_round - 1]


def find_early_stop(curve: Sequence[float], patience: int) -> EarlyStoppingResult:
    """Find the earliest round with the lowest error, stopping after ``patience`` rounds without improvement."""
    best_index = 0
    for index, error in enumerate(curve):
        if error < curve[best_index]:
            best_index = index
        elif index - best_index >= patience:
            return EarlyStoppingResult(best_index + 1, True)
    return EarlyStoppingResult(best_index + 1, False)


def fit_boosted_folds(
    data: TrainingSet,
    settings: TreeSettings,
    common_stop: bool = False,
    with_train_errors: bool = False,
    journal: FitCheckpoint | None = None,
) -> list[FoldResult]:
    """For each fold, train a boosted model on the other folds' rows until its validation error stops improving.

    With ``common_stop``, all folds stop together based on their mean error. A fold with no validation rows trains as
    long as the longest-running fold. With a ``journal``, an interrupted fit resumes from its last checkpointed chunk
    and produces the same result.
    """
    spark, fitted, residuals = data.matrix.sparkSession, {}, None
    next_rounds = dict.fromkeys(
        data.fold_rows,
        min(_FIRST_CHUNK_PATIENCE_MULTIPLIER * settings.patience, settings.max_rounds),
    )
    with rolling_scope(spark) as step:
        shared_fit = None
        if data.binned:
            shared_fit = SharedFit(
                data.binned(settings.bins),
                {n: _build_estimator(data, settings, n) for n in next_rounds},
                step,
            )
        for chunk_index in count():
            with (
                nullcontext()
                if shared_fit
                else data.inputs(list(next_rounds), residuals)
            ) as inputs:
                restored = journal and journal.recall(chunk_index)
                if shared_fit:
                    chunks = (
                        shared_fit.take_up(restored)
                        if restored
                        else shared_fit.grow(next_rounds, with_train_errors)
                    )
                else:
                    chunks = restored or _fit_chunks(
                        data, inputs, settings, fitted, next_rounds, with_train_errors
                    )
                fitted |= {
                    fold: _concat_chunks(data, fitted.get(fold), chunk)
                    for fold, chunk in chunks.items()
                }
                best_rounds = _select_best_rounds(
                    fitted, settings.patience, common_stop
                )
                stop_rounds = {
                    fold: min(best + settings.patience, settings.max_rounds)
                    for fold, best in best_rounds.items()
                }
                remaining = {
                    fold: stop_rounds[fold] - fitted[fold].trees.getNumTrees
                    for fold in chunks
                }
                next_rounds = {
                    fold: min(rounds, _MAX_LATER_CHUNK_ROUNDS)
                    for fold, rounds in remaining.items()
                    if rounds > 0
                }
                if not next_rounds:
                    return [
                        _build_fold_result(
                            data, fitted[fold], best_rounds[fold], stop_rounds[fold]
                        )
                        for fold in data.fold_rows
                    ]
                logger.info(
                    "The best rounds so far are %s; folds %s go on",
                    list(best_rounds.values()),
                    list(next_rounds),
                )
                if journal and not restored:
                    journal.record(chunks)
                if not shared_fit:
                    with step():
                        residuals = data.store_residuals(
                            _update_residuals(data, inputs, chunks, list(next_rounds)),
                            list(next_rounds),
                        )


def cv_score(
    data: TrainingSet,
    settings: TreeSettings,
    with_train_errors: bool = False,
    journal: FitCheckpoint | None = None,
) -> CrossValidationResult:
    """Cross-validate with early stopping on the mean validation error. For ``journal``, see :func:`fit_boosted_folds`."""
    results = fit_boosted_folds(
        data,
        settings,
        common_stop=True,
        with_train_errors=with_train_errors,
        journal=journal,
    )
    valid_errors = [result.valid for result in results]
    return CrossValidationResult(
        valid_errors,
        [result.train for result in results],
        _mean_curve(valid_errors),
        results[0].best_round,
    )


def _mean_curve(curves: Sequence[Sequence[float]]) -> list[float]:
    return [fmean(errors) for errors in zip(*filter(None, curves))]


def _select_best_rounds(
    fitted: Mapping[int, TreeChunk], patience: int, common_stop: bool
) -> dict[int, int]:
    if common_stop:
        mean_errors = _mean_curve([chunk.valid for chunk in fitted.values()])
        return dict.fromkeys(fitted, find_early_stop(mean_errors, patience).best_round)
    best_rounds = {
        fold: find_early_stop(chunk.valid, patience).best_round
        for fold, chunk in fitted.items()
        if chunk.valid
    }
    return {fold: best_rounds.get(fold, max(best_rounds.values())) for fold in fitted}


def _concat_chunks(
    data: TrainingSet, earlier: TreeChunk | None, later: TreeChunk
) -> TreeChunk:
    if earlier is None:
        return later
    trees = concat_models(data.matrix.sparkSession, [earlier.trees, later.trees])
    return TreeChunk(trees, earlier.valid + later.valid, earlier.train + later.train)


def _build_fold_result(
    data: TrainingSet, fitted: TreeChunk, best_round: int, stop_round: int
) -> FoldResult:
    num_trees = min(stop_round, fitted.trees.getNumTrees)
    model = truncate_model(data.matrix.sparkSession, fitted.trees, num_trees)
    return FoldResult(
        model,
        fitted.valid[:num_trees],
        fitted.train[:num_trees],
        min(best_round, num_trees),
        num_trees,
    )


def _build_estimator(
    data: TrainingSet, settings: TreeSettings, fold: int
) -> GBTRegressor:
    return settings.estimator(
        data.rows - data.fold_rows[fold], seed=2 ** ((fold - 1) % 62)
    )


def _fit_chunks(
    data: TrainingSet,
    inputs: DataFrame,
    settings: TreeSettings,
    fitted: Mapping[int, TreeChunk],
    wanted: Mapping[int, int],
    with_train_errors: bool,
) -> dict[int, TreeChunk]:
    """Fit the next chunk for each fold in ``wanted``, which maps folds to the number of trees to add."""

    def fit_fold(fold: int) -> TreeChunk:
        vector = F.col(data.layout.vector_name(fold))
        residual = F.col(residual_name(fold))
        df = inputs.select("fold", vector.alias("features"), residual.alias("label"))
        estimator = _build_estimator(data, settings, fold)
        # Each fit scans its rows three times, and every scan of the shared cache decodes the vectors of all folds.
        with (
            cached(df, StorageLevel.DISK_ONLY)
            if data.layout.categories
            else nullcontext()
        ):
            train_df = df.filter(F.col("fold") != fold)
            valid_df = df.filter(F.col("fold") == fold)
            if fold in fitted:
                trees = _fit_next_trees(
                    estimator, train_df, fitted[fold].trees.getNumTrees, wanted[fold]
                )
            else:
                trees = estimator.setMaxIter(wanted[fold]).fit(train_df)
            valid_errors = (
                _rmse_per_iteration(trees, valid_df) if data.fold_rows[fold] else []
            )
            return TreeChunk(
                trees,
                valid_errors,
                _rmse_per_iteration(trees, train_df) if with_train_errors else [],
            )

    return dict(
        zip(
            wanted,
            run_folds_concurrently(
                inputs.sparkSession, fit_fold, wanted, max_concurrent_folds(data)
            ),
        )
    )


def max_concurrent_folds(data: TrainingSet) -> int:
    """Return how many folds to fit concurrently: enough to saturate the cluster, if their binned rows fit in memory.

    Each fit caches its own copy. A copy that spills to disk is deserialized again for every level of every tree.
    """
    spark = data.matrix.sparkSession
    folds_to_saturate = math.ceil(
        _TASKS_IN_FLIGHT_PER_CORE * spark.sparkContext.defaultParallelism / data.tasks
    )
    binned_bytes = data.rows * (
        _BINNED_CELL_BYTES * len(data.layout.features) + _BINNED_ROW_BYTES
    )
    return max(
        min(
            folds_to_saturate,
            int(_BINNED_MEMORY_SHARE * storage_memory_bytes(spark) / binned_bytes),
        ),
        1,
    )


def _fit_next_trees(
    estimator: GBTRegressor, train_df: DataFrame, num_fitted: int, num_rounds: int
) -> GBTRegressionModel:
    """Fit ``num_rounds`` more trees after ``num_fitted`` existing ones, whose residual is in the ``label`` column.

    As in MLlib's booster, each tree is fitted to twice the residual with the next seed, and weighted by the step size.
    """
    spark = train_df.sparkSession
    seed = estimator.getSeed() + num_fitted
    chunk = []
    for round_index in range(num_rounds):
        predictions = (
            chunk[0].transform(train_df)
            if chunk
            else train_df.withColumn("prediction", F.lit(0.0))
        )
        gradients = predictions.selectExpr(
            "features", "2 * (label - prediction) AS label"
        )
        tree = estimator.setMaxIter(1).setSeed(seed + round_index).fit(gradients)
        chunk = [concat_models(spark, [*chunk, tree], weight=estimator.getStepSize())]
    return chunk[0]


def _update_residuals(
    data: TrainingSet,
    inputs: DataFrame,
    chunks: Mapping[int, TreeChunk],
    folds: Sequence[int],
) -> DataFrame:
    """Subtract the predictions of each fold's new chunk from that fold's residual column."""
    for fold in folds:
        inputs = with_predictions(
            inputs, chunks[fold].trees, data.layout.vector_name(fold), f"added_{fold}"
        )
    return inputs.withColumns(
        {residual_name(n): F.col(residual_name(n)) - F.col(f"added_{n}") for n in folds}
    )


def _rmse_per_iteration(model: GBTRegressionModel, df: DataFrame) -> list[float]:
    return [math.sqrt(mse) for mse in model.evaluateEachIteration(df, "squared")]
