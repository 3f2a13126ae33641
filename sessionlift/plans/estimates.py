"""Jobs that profile the data in a single low-cost pass using sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlift.operators import sketches
from sessionlift.operators.columns import nullify_placeholders
from sessionlift.operators.feature_tables import (
    CATEGORIES_AND_CROSSES,
    DAILY_MEASURES,
    clean_and_cross_categories,
)
from sessionlift.schema import DAY, REVENUE, TEXT_CATEGORIES, VISITOR
from sessionlift.sources.sessions import TRAIN, read_sessions

_LONG_TAILED_COLUMNS = (
    VISITOR,
    "city",
    "network_domain",
    "keyword",
    "referral_path",
    "source",
)


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per day and over a trailing window of 28 observed days."""
    return sketches.estimate_daily_visitors(
        read_sessions(spark, data_dir, [DAY, VISITOR]), DAY, VISITOR
    )


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each categorical feature and feature cross, to size dictionaries before encoding."""
    crossed_df = clean_and_cross_categories(
        read_sessions(spark, data_dir, TEXT_CATEGORIES)
    )
    return sketches.estimate_cardinality(crossed_df, CATEGORIES_AND_CROSSES)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the session measures and of non-zero revenue in the train split."""
    measures_df = read_sessions(spark, data_dir, [*DAILY_MEASURES, REVENUE], TRAIN)
    return sketches.estimate_percentiles(
        measures_df.withColumn(REVENUE, F.nullifzero(REVENUE)), measures_df.columns
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find heavy hitters among visitor IDs and long-tailed categorical columns, to detect skew."""
    cleaned_df = nullify_placeholders(
        read_sessions(spark, data_dir, _LONG_TAILED_COLUMNS), _LONG_TAILED_COLUMNS
    )
    return sketches.estimate_frequent_values(cleaned_df, _LONG_TAILED_COLUMNS, share)
