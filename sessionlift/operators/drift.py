"""Measure each feature's distribution drift between the train and test splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlift.functions.text import quoted
from sessionlift.operators.windows import SkewSafeWindow
from sessionlift.schema import SPLIT
from sessionlift.session import scaled_shuffle_partitions
from sessionlift.storage.scratch import materialize, create_small_df

_SPLIT_NAMES = ("train", "test")
_VALUES_PER_TASK = 4_000_000


def distribution_drift(
    df: DataFrame, features: Sequence[str], split_col: str = SPLIT
) -> DataFrame:
    """Return each numeric feature's missing rate and mean per split, and the exact Kolmogorov-Smirnov ``distance``.

    The distance is the maximum absolute difference between the empirical CDFs of the train and test values.
    Null and NaN count as missing, and a statistic is null if there are no values to compute it from.

    The input is scanned once and aggregated to a count per distinct value, so a dominant value causes no skew.
    Running sums are computed in evenly sized blocks, so high-cardinality features cause no skew either.
    The task count scales with the number of values, which bounds memory per task. ``df`` should read a stored table.
    """
    feature_array = F.expr(
        f"array({', '.join(f'nanvl(double({quoted(name)}), NULL)' for name in features)})"
    )
    values_df = df.select(
        F.col(split_col).alias("is_test"),
        F.posexplode(feature_array).alias("slot", "value"),
    )
    split_counts = F.count_if(~F.col("is_test")).alias("train"), F.count_if(
        "is_test"
    ).alias("test")
    with scaled_shuffle_partitions(
        df, max(_VALUES_PER_TASK // max(len(features), 1), 1)
    ):
        counts_df = materialize(values_df.groupBy("slot", "value").agg(*split_counts))

    is_not_null = F.col("value").isNotNull()
    statistics = []
    for split in _SPLIT_NAMES:
        row_count = F.col(split)
        non_null_count = F.sum(F.when(is_not_null, row_count).otherwise(0))
        statistics += [
            non_null_count.alias(f"{split}_values"),
            F.try_divide(F.sum(row_count) - non_null_count, F.sum(row_count)).alias(
                f"{split}_missing"
            ),
            F.try_divide(
                F.sum(F.when(row_count > 0, F.col("value") * row_count)), non_null_count
            ).alias(f"{split}_mean"),
        ]
    # One row per feature, so it is small enough to broadcast.
    stats_df = F.broadcast(materialize(counts_df.groupBy("slot").agg(*statistics)))

    train_cdf, test_cdf = (
        F.try_divide(f"{split}_so_far", f"{split}_values") for split in _SPLIT_NAMES
    )
    ks_distance = F.max(F.abs(train_cdf - test_cdf)).alias("distance")
    with scaled_shuffle_partitions(counts_df, _VALUES_PER_TASK):
        window = SkewSafeWindow(counts_df.filter(is_not_null), ["slot"], ["value"])
        cumulative_df = window.with_columns(
            **{f"{split}_so_far": window.running_sum(split) for split in _SPLIT_NAMES}
        )
        distances_df = materialize(
            cumulative_df.join(stats_df, "slot").groupBy("slot").agg(ks_distance)
        )

    feature_names_df = create_small_df(
        df.sparkSession, enumerate(features), "slot int, feature string"
    )
    report_df = feature_names_df.join(stats_df, "slot", "left").join(
        distances_df, "slot", "left"
    )
    return report_df.select(
        "feature",
        "train_missing",
        "test_missing",
        "train_mean",
        "test_mean",
        "distance",
    )
