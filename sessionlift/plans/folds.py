"""Jobs that assign the train sessions to cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlift.operators.columns import add_conversion_label
from sessionlift.operators.folds import (
    FOLD_SEED,
    group_kfold,
    shuffled_kfold,
    stratified_kfold,
)
from sessionlift.schema import REVENUE, ROW_ID, VISITOR
from sessionlift.sources.sessions import TRAIN, read_sessions
from sessionlift.storage.scratch import materialize


def visitor_group_folds(
    spark: SparkSession, data_dir: str, folds: int = 10, seed: int = FOLD_SEED
) -> DataFrame:
    """Assign group k-folds with equal visitor counts, so no visitor leaks from training into validation."""
    return group_kfold(
        read_sessions(spark, data_dir, [ROW_ID, VISITOR], TRAIN), [VISITOR], folds, seed
    )


def shuffled_session_folds(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = FOLD_SEED
) -> DataFrame:
    """Assign sessions to shuffled, equally sized folds that are reproducible across runs."""
    return shuffled_kfold(
        read_sessions(spark, data_dir, [ROW_ID], TRAIN), [ROW_ID], folds, seed
    )


def stratified_session_folds(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = FOLD_SEED
) -> DataFrame:
    """Assign sessions to shuffled folds, stratified so that each has the same purchase rate."""
    labelled_df = materialize(
        add_conversion_label(
            read_sessions(spark, data_dir, [ROW_ID, REVENUE], TRAIN)
        ).drop(REVENUE)
    )
    return stratified_kfold(labelled_df, ["converted"], [ROW_ID], folds, seed)
