"""Single-pass approximate aggregations using fixed-size, mergeable sketches. Raw values are never shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlift.operators.dictionary import unpivot_categories
from sessionlift.operators.profile import profile

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Keeps the count error of a frequent value below 0.03% of the total row count.
_MAX_TRACKED_VALUES = 10_000


def _distinct_sketch(column: str) -> Column:
    # Hash the values first: the HLL sketch ignores empty strings, which must count as a distinct value here.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _HLL_PRECISION
    )


def estimate_daily_visitors(
    df: DataFrame, date_col: str, visitor_col: str, days: int = 28
) -> DataFrame:
    """Estimate distinct visitors per day, and over the trailing ``days`` observed days as ``visitors_<days>``.

    The unpartitioned window processes one sketch per day, so its size is bounded by the number of dates.
    """
    daily_df = df.groupBy(date_col).agg(
        F.count("*").alias("sessions"), _distinct_sketch(visitor_col).alias("_sketch")
    )
    trailing_window = Window.orderBy(date_col).rowsBetween(1 - days, Window.currentRow)
    return daily_df.select(
        date_col,
        "sessions",
        F.hll_sketch_estimate("_sketch").alias("visitors"),
        F.hll_sketch_estimate(F.hll_union_agg("_sketch").over(trailing_window)).alias(
            f"visitors_{days}"
        ),
    )


def estimate_cardinality(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's exact non-null count (``present``) and estimated cardinality (``distinct_values``)."""
    cardinality = F.hll_sketch_estimate(_distinct_sketch("category")).alias(
        "distinct_values"
    )
    return (
        unpivot_categories(df, features)
        .groupBy("feature")
        .agg(F.count("category").alias("present"), cardinality)
    )


def estimate_percentiles(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate percentiles 1 to 99 of numeric columns of the same type. Each ``estimate`` is an observed value."""
    quantiles = ", ".join(str(percentile / 100) for percentile in range(1, 100))
    percentile_expr = (
        f"percentile_approx({{c}}, array({quantiles}), {_QUANTILE_ACCURACY})"
    )
    profile_df = profile(df, features, present="count({c})", estimates=percentile_expr)
    long_df = profile_df.select(
        "field", "present", F.posexplode("estimates").alias("index", "estimate")
    )
    return long_df.select(
        F.col("field").alias("feature"),
        (F.col("index") + 1).alias("percentile"),
        "present",
        "estimate",
    )


def estimate_frequent_values(
    df: DataFrame, features: Sequence[str], share: float = 0.005
) -> DataFrame:
    """Return all string values that occur in at least ``share`` of the rows. May include slightly rarer values."""
    threshold = 0.9 * share
    k = math.ceil(1 / threshold) + 1
    top_k_expr = f"approx_top_k({{c}}, {k}, {max(_MAX_TRACKED_VALUES, 40 * k)})"
    profile_df = profile(df, features, total_rows="count(*)", top=top_k_expr)
    top_k_df = profile_df.select(
        F.col("field").alias("feature"),
        F.inline("top").alias("category", "estimated_rows"),
        "total_rows",
    )
    return top_k_df.filter(
        F.col("category").isNotNull()
        & (F.col("estimated_rows") >= threshold * F.col("total_rows"))
    )
