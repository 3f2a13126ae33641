"""Union, split, sort, deduplicate and filter rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from sessionlift.operators.windows import with_position
from sessionlift.schema import SPLIT

_PLAIN_LIMIT_RATIO = 100


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, table: acc.unionByName(table, allowMissingColumns=True), tables
    )


def union_train_test(
    train: DataFrame, test: DataFrame, split_col: str = SPLIT
) -> DataFrame:
    """Union the train and test splits, adding a Boolean ``split_col`` that is true for test rows."""
    return union_tables(
        [
            train.select(F.lit(False).alias(split_col), "*"),
            test.select(F.lit(True).alias(split_col), "*"),
        ]
    )


def split_train_test(
    df: DataFrame, split_col: str = SPLIT
) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into its train rows and test rows."""
    return df.filter(~F.col(split_col)), df.filter(F.col(split_col))


def head_rows(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """Return exactly the first ``n`` rows sorted by ``order``.

    A plain ``limit`` sends the top ``n`` rows of every partition to a single task. The n-th row of a sample is an
    upper bound for the n-th row of the table, so large tables are prefiltered on that bound to leave few candidates.
    """
    row_count = df.count()
    leading_col = F.col(order[0])
    if row_count > _PLAIN_LIMIT_RATIO * n:
        sampled = (
            df.sample(math.sqrt(n / row_count), seed=0).orderBy(leading_col).limit(n)
        )
        sample_count, upper_bound = sampled.agg(
            F.count("*"), F.max(leading_col)
        ).first()
        if sample_count == n:
            df = df.filter(leading_col.isNull() | (leading_col <= upper_bound))
    return df.orderBy(*order).limit(n)


def sort_sessions(
    df: DataFrame, keys: Sequence[str], row_key: Sequence[str]
) -> DataFrame:
    """Add ``sorted_position`` (by ``keys``, then input order) and ``input_position`` (to restore the input order)."""
    with_input_position = with_position(df, row_key, "input_position")
    indexed = with_position(with_input_position, [*keys, *row_key], "sorted_position")
    return indexed.select(*df.columns, "sorted_position", "input_position")


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys in sorted order."""
    return df.select(*keys).distinct().orderBy(*keys)


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last row in ``order``.

    This uses an aggregation, so duplicates are combined before the shuffle, and it also supports streaming in update mode.
    """
    value_struct = F.struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(
        F.max_by(value_struct, F.struct(*order)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*")


def outlier_threshold(df: DataFrame, column: str, k: float = 2) -> float | None:
    """Return the mean plus ``k`` population standard deviations of the positive values, or None if there are none."""
    positive = F.when(F.col(column) > 0, F.col(column))
    as_decimal = positive.try_cast("decimal(19,0)")
    count, total, sum_squares, approx_threshold = df.agg(
        F.count(positive),
        F.sum(as_decimal),
        F.try_sum(as_decimal * as_decimal),
        F.avg(positive) + k * F.stddev_pop(positive),
    ).first()
    if sum_squares is None or not isinstance(df.schema[column].dataType, IntegralType):
        return approx_threshold
    # Integers can fall exactly on the threshold, where floating-point error would determine whether they are filtered out.
    scaled_margin = Fraction(k * math.sqrt(count * int(sum_squares) - int(total) ** 2))
    return float((int(total) + scaled_margin) / count)


def filter_outliers(df: DataFrame, column: str, k: float = 2) -> DataFrame:
    """Keep rows strictly below :func:`outlier_threshold`, which is added as ``threshold``. Nulls are filled with 0."""
    threshold = outlier_threshold(df, column, k)
    filled = df.withColumns(
        {
            column: F.coalesce(column, F.lit(0)),
            "threshold": F.lit(threshold).cast("double"),
        }
    )
    return filled if threshold is None else filled.filter(F.col(column) < threshold)
