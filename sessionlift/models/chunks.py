"""Utilities to concatenate, truncate, checkpoint and restore boosted models as chunks of consecutive trees."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from sessionlift.storage.files import create_json, read_json
from sessionlift.storage.tables import CommitMetadata, VersionedFolder

T = TypeVar("T")


class TreeChunk(NamedTuple):
    """Consecutive ``trees`` of one fold's model, with the full model's validation and training error after each."""

    trees: GBTRegressionModel
    valid: list[float]
    train: list[float]


def run_folds_concurrently(
    spark: SparkSession,
    func: Callable[[int], T],
    folds: Iterable[int],
    max_workers: int = 10,
) -> list[T]:
    """Call ``func`` for each fold on up to ``max_workers`` threads and return the results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), fold) for fold in folds
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def concat_models(
    spark: SparkSession,
    models: Sequence[GBTRegressionModel],
    rounds: int | None = None,
    weight: float | None = None,
) -> GBTRegressionModel:
    """Concatenate the trees of several models into a single model.

    If given, ``rounds`` keeps only that many leading trees and ``weight`` overrides every tree's weight.
    MLlib exposes the required constructor only on the JVM side.
    """
    jvm = spark._jvm
    new_array = spark.sparkContext._gateway.new_array
    arraycopy = getattr(jvm, "java.lang.System").arraycopy
    tree_counts = [model.getNumTrees for model in models]
    num_trees = sum(tree_counts) if rounds is None else min(rounds, sum(tree_counts))
    trees = new_array(
        getattr(jvm, "org.apache.spark.ml.regression.DecisionTreeRegressionModel"),
        num_trees,
    )
    weights = new_array(jvm.double, num_trees)
    for model, start, size in zip(
        models, accumulate(tree_counts, initial=0), tree_counts
    ):
        if start < num_trees:
            arraycopy(
                model._java_obj.trees(), 0, trees, start, min(size, num_trees - start)
            )
            arraycopy(
                model._java_obj.treeWeights(),
                0,
                weights,
                start,
                min(size, num_trees - start),
            )
    if weight is not None:
        getattr(jvm, "java.util.Arrays").fill(weights, float(weight))
    java_model_class = getattr(jvm, "org.apache.spark.ml.regression.GBTRegressionModel")
    return GBTRegressionModel(
        java_model_class(models[0].uid, trees, weights, models[0].numFeatures)
    )


def truncate_model(
    spark: SparkSession, model: GBTRegressionModel, rounds: int
) -> GBTRegressionModel:
    """Return the model truncated to its first ``rounds`` trees."""
    return (
        model if rounds >= model.getNumTrees else concat_models(spark, [model], rounds)
    )


def with_predictions(
    df: DataFrame,
    model: GBTRegressionModel,
    features_col: str,
    prediction_col: str,
    leaf_col: str = "",
) -> DataFrame:
    """Score ``features_col`` into ``prediction_col``, and add each tree's leaf index as ``leaf_col`` if given."""
    return model.transform(
        df,
        {
            model.featuresCol: features_col,
            model.predictionCol: prediction_col,
            model.leafCol: leaf_col,
        },
    )


class FitCheckpoint:
    """Checkpoint for the tree chunks of all folds in a fit, committed as they complete.

    ``fit_metadata`` identifies the fit by its table version, folds and settings. With ``resume``, chunks from an
    interrupted fit with the same metadata are restored instead of being refitted.
    """

    def __init__(
        self, folder: VersionedFolder, fit_metadata: CommitMetadata, resume: bool = True
    ) -> None:
        self._folder, self._origin = folder, fit_metadata
        self._parts: list[str] = (
            folder.notes()["parts"] if resume and folder.has_notes(fit_metadata) else []
        )

    def recall(self, index: int) -> dict[int, TreeChunk] | None:
        """Load the chunks at the zero-based checkpoint ``index``, keyed by fold, or ``None`` if there are none."""
        if index >= len(self._parts):
            return None
        spark = self._folder.spark
        part_path = f"{self._folder.path}/{self._parts[index]}"
        errors = {
            int(fold): curves
            for fold, curves in read_json(spark, f"{part_path}/errors.json").items()
        }
        models = run_folds_concurrently(
            spark,
            lambda fold: GBTRegressionModel.load(f"{part_path}/fold-{fold}"),
            errors,
        )
        return {
            fold: TreeChunk(model, *errors[fold]) for fold, model in zip(errors, models)
        }

    def record(self, chunks: Mapping[int, TreeChunk]) -> None:
        """Atomically commit the next chunk of every fold that is still training."""
        spark = self._folder.spark
        part = self._folder.begin()
        part_path = f"{self._folder.path}/{part}"
        run_folds_concurrently(
            spark,
            lambda fold: chunks[fold].trees.save(f"{part_path}/fold-{fold}"),
            chunks,
        )
        create_json(
            spark,
            f"{part_path}/errors.json",
            {fold: [chunk.valid, chunk.train] for fold, chunk in chunks.items()},
        )
        self._parts.append(part)
        self._folder.commit(part, {**self._origin, "parts": self._parts})
