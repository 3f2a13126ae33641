"""Checkpointed session features shared by the training, scoring and tuning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlift.operators.feature_tables import (
    SESSION_FEATURES,
    build_session_features,
)
from sessionlift.schema import SPLIT
from sessionlift.sources.sessions import read_first_raw_sessions, read_raw_sessions
from sessionlift.storage.tables import Table


def write_features(raw_df: DataFrame, table: Table) -> None:
    """Build and persist features from raw sessions, along with the purchase rates used to target-encode them."""
    rates_table = Table(table.spark, f"{table.path}_rates")
    features_df = build_session_features(raw_df, rates_table.write)
    table.write(
        features_df,
        [SPLIT],
        {"features": SESSION_FEATURES, "rates": rates_table.notes()["id"]},
    )


def read_purchase_rates(feature_table: Table) -> DataFrame:
    """Read the version of the purchase rates that was used to encode ``feature_table``."""
    return feature_table.spark.read.parquet(
        f"{feature_table.path}_rates/{feature_table.notes()['rates']}"
    )


def checkpoint_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    reuse: bool = False,
    debug: bool = False,
) -> Table:
    """Checkpoint the session features in ``output_dir``, along with the list of features available to models.

    With ``reuse``, an existing committed table is returned without reading the exports. With ``debug``, only the
    first rows of each export are read.
    """
    table = Table(spark, f"{output_dir}/session_features")
    if not (reuse and table.exists()):
        raw_df = (
            read_first_raw_sessions(spark, data_dir)
            if debug
            else read_raw_sessions(spark, data_dir)
        )
        write_features(raw_df, table)
    return table
