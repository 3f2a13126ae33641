"""Aggregations by key, day and visitor. All use partial aggregation, which reduces hot keys before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlift.functions.numeric import finite_or_null
from sessionlift.functions.text import quoted
from sessionlift.operators.columns import finalize_predictions
from sessionlift.operators.joins import lookup_join
from sessionlift.schema import DAY, REVENUE, VISITOR

_ROLLUP_STATISTICS = {
    "sum": "coalesce(sum({0}), 0)",
    "max": "max({0})",
    "min": "min({0})",
    # Unlike avg, this reuses the sum, which makes the shuffled rows 20% smaller.
    "mean": "try_divide(sum({0}), count({0}))",
}


def total(column: str, name: str | None = None) -> Column:
    """Return an aggregate expression that sums a column, giving 0 instead of null if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0)).alias(name or column)


def add_key_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Add ``<column>_count``, the number of rows with the same value, or null if the value is null.

    Only duplicate values are joined back, which keeps the lookup table small for nearly unique ids.
    """
    result_df = df
    for column in columns:
        count_col = f"{column}_count"
        is_not_null = F.col(column).isNotNull()
        duplicates_df = (
            df.filter(is_not_null)
            .groupBy(column)
            .agg(F.count("*").alias(count_col))
            .filter(F.col(count_col) > 1)
        )
        result_df = lookup_join(result_df, duplicates_df, [column]).withColumn(
            count_col, F.when(is_not_null, F.coalesce(count_col, F.lit(1)))
        )
    return result_df


def daily_totals(
    df: DataFrame, day_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Group by ``day_keys`` and sum each column as ``daily_<column>``."""
    return df.groupBy(*day_keys).agg(
        *(total(column, f"daily_{column}") for column in columns)
    )


def daily_activity(
    df: DataFrame,
    day_keys: Sequence[str],
    sum_cols: Sequence[str] = (),
    visitor: str = VISITOR,
) -> DataFrame:
    """Group by ``day_keys``, count ``sessions`` and exact distinct ``visitors``, and sum each of ``sum_cols``."""
    counts = [
        F.count("*").alias("sessions"),
        F.count_distinct(visitor).alias("visitors"),
    ]
    return df.groupBy(*day_keys).agg(*counts, *map(total, sum_cols))


def add_daily_shares(
    df: DataFrame,
    day_keys: Sequence[str],
    columns: Sequence[str],
    totals_df: DataFrame | None = None,
) -> DataFrame:
    """Add the total ``daily_<column>`` and the row's fraction of it, ``share_<column>``, which is null if the total is 0.

    Pass precomputed :func:`daily_totals` as ``totals_df`` when there is a cheaper source for them than ``df``.
    """
    joined_df = lookup_join(
        df,
        daily_totals(df, day_keys, columns) if totals_df is None else totals_df,
        day_keys,
    )
    return joined_df.withColumns(
        {
            f"share_{column}": F.try_divide(column, f"daily_{column}")
            for column in columns
        }
    )


def rolling_daily_mean(
    daily_df: DataFrame,
    column: str,
    date: str = DAY,
    keys: Sequence[str] = (),
    window_size: int = 28,
    min_periods: int = 7,
) -> DataFrame:
    """Add ``rolling_mean`` over the last ``window_size`` observed days, null with fewer than ``min_periods`` values.

    ``daily_df`` has one row per key and day, so window partitions are bounded by the number of days, not sessions.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(date)
        .rowsBetween(1 - window_size, Window.currentRow)
    )
    has_min_periods = F.count(column).over(window) >= min_periods
    return daily_df.withColumn(
        "rolling_mean", F.when(has_min_periods, F.avg(column).over(window))
    )


def ratio_to_rolling_mean(
    daily_df: DataFrame, column: str, date: str = DAY, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the :func:`rolling_daily_mean` and ``trend_ratio``, the daily value divided by that mean."""
    rolling_df = rolling_daily_mean(daily_df, column, date, keys)
    return rolling_df.withColumn("trend_ratio", F.try_divide(column, "rolling_mean"))


def rollup_column_names(features: Sequence[str]) -> list[str]:
    """Return the names of the columns that :func:`visitor_rollup` produces for ``features``."""
    return [
        f"{feature}_{statistic}"
        for feature in features
        for statistic in _ROLLUP_STATISTICS
    ]


def visitor_rollup(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], label: str = REVENUE
) -> DataFrame:
    """Aggregate to one row per key with a ``sessions`` count, each feature's sum, max, min and mean, and the label sum.

    Nulls are ignored; if all values are null, the sum is 0 and the other statistics are null. Supports streaming input.
    """
    expressions = [
        sql.format(quoted(feature))
        for feature in features
        for sql in _ROLLUP_STATISTICS.values()
    ]
    statistics = [
        F.expr(f"{sql} AS {quoted(name)}")
        for sql, name in zip(expressions, rollup_column_names(features))
    ]
    return df.groupBy(*keys).agg(
        F.count("*").alias("sessions"), *statistics, total(label, f"{label}_sum")
    )


def sum_session_predictions(
    df: DataFrame,
    keys: Sequence[str],
    prediction_col: str = "prediction",
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum the finite linear-scale predictions per key, then log-transform the total. Also sum each of ``sum_cols``."""
    totals_df = (
        df.withColumn(prediction_col, finite_or_null(F.col(prediction_col)))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("sessions"),
            F.count(prediction_col).alias("scored"),
            total(prediction_col, "predicted_revenue"),
            *map(total, sum_cols),
        )
    )
    return finalize_predictions(totals_df, "predicted_revenue")
