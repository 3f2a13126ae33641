"""Jobs that fit categorical encoding dictionaries, persist them for later scoring, and apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlift.models.matrix import log_label
from sessionlift.operators import encoders
from sessionlift.operators.columns import add_conversion_label
from sessionlift.operators.feature_tables import (
    CATEGORIES_AND_CROSSES,
    clean_and_cross_categories,
)
from sessionlift.operators.joins import join_on_row_key
from sessionlift.schema import (
    REVENUE,
    ROW_ID,
    ROW_KEY,
    SESSION_KEY,
    SPLIT,
    TEXT_CATEGORIES,
)
from sessionlift.sources.csv_files import write_csv
from sessionlift.sources.inputs import read_input
from sessionlift.sources.sessions import TEST, TRAIN, read_sessions
from sessionlift.storage.scratch import bucketed, materialize, output_folder
from sessionlift.storage.tables import Table


def target_encoding_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and persist the train purchase rate for each value of every categorical feature and feature cross."""
    train_df = add_conversion_label(
        clean_and_cross_categories(
            read_sessions(spark, data_dir, [*TEXT_CATEGORIES, REVENUE], TRAIN)
        )
    )
    rates_table = Table(
        spark, f"{output_folder(spark, output, 'encoding')}/purchase_rates"
    )
    return rates_table.write(
        encoders.build_target_dictionary(train_df, CATEGORIES_AND_CROSSES)
    )


def first_seen_codes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and persist label encodings on the train split, numbered by first occurrence in visitor and time order."""
    order_cols = [*SESSION_KEY, ROW_ID]
    train_df = read_sessions(spark, data_dir, [*order_cols, *TEXT_CATEGORIES], TRAIN)
    codes_table = Table(
        spark, f"{output_folder(spark, output, 'encoding')}/category_codes"
    )
    return codes_table.write(
        encoders.build_first_seen_dictionary(train_df, TEXT_CATEGORIES, order_cols)
    )


def apply_train_codes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label-encode the test sessions with the persisted train dictionary (-1 for unseen values) and export them."""
    output_dir = output_folder(spark, output, "encoding")
    test_df = read_sessions(spark, data_dir, [ROW_ID, *TEXT_CATEGORIES], TEST)
    encoded_df = encoders.apply_codes(
        test_df,
        first_seen_codes(spark, data_dir, output_dir),
        TEXT_CATEGORIES,
        [ROW_ID],
    )
    materialized_df = materialize(encoded_df.drop(*TEXT_CATEGORIES))
    write_csv(materialized_df, f"{output_dir}/coded_test_sessions")
    return materialized_df


def one_hot_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """One-hot encode each session's categorical columns as sparse indices, and persist the index-to-value mapping."""
    sessions_df = materialize(
        read_sessions(spark, data_dir, [*ROW_KEY, *TEXT_CATEGORIES])
    )
    indicators_table = Table(
        spark, f"{output_folder(spark, output, 'encoding')}/indicators"
    )
    layout_df = indicators_table.write(
        encoders.build_one_hot_layout(sessions_df, TEXT_CATEGORIES)
    )
    encoded_df = encoders.one_hot_positions(sessions_df, layout_df, TEXT_CATEGORIES)
    return encoded_df.select(
        *ROW_KEY, F.lit(layout_df.count()).cast("long").alias("width"), "ones"
    )


def out_of_fold_category_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode all categorical features and feature crosses with their out-of-fold mean log revenue.

    Fold assignments come from an earlier run. No minimum frequency is applied.
    """
    sessions_df = read_sessions(spark, data_dir, [*ROW_KEY, REVENUE, *TEXT_CATEGORIES])
    folds_df = read_input(spark, data_dir, "session_oof").select(
        F.lit(False).alias(SPLIT), ROW_ID, "fold"
    )
    crossed_df = clean_and_cross_categories(
        bucketed(join_on_row_key(sessions_df, folds_df, ROW_KEY, "left"), ROW_KEY)
    )
    encoded_df = encoders.add_out_of_fold_means(
        crossed_df, CATEGORIES_AND_CROSSES, log_label(REVENUE)
    )
    return encoded_df.select(
        *ROW_KEY, "fold", *(f"mean_{name}" for name in CATEGORIES_AND_CROSSES)
    )
