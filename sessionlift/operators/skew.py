"""Hot key detection and range partitioning for skewed data, based on a bounded sample.

Sampling only affects how rows are partitioned. Results never depend on which rows were sampled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sessionlift.session import shuffle_partitions

_SLICES_PER_TASK = 4
_SLICE_COUNT_SOFT_LIMIT = 16_384
_ROWS_PER_SLICE = 2**22
_SAMPLE_ROWS_PER_SLICE = 16


def target_slice_count(rows: int, tasks: int) -> int:
    """Return the target number of similarly sized slices: a few per shuffle task, so hashing balances the load.

    Each slice adds a literal to the query plan, so the soft limit is exceeded only when the row count requires it.
    """
    return min(
        _SLICES_PER_TASK * tasks, max(_SLICE_COUNT_SOFT_LIMIT, rows // _ROWS_PER_SLICE)
    )


def _sample_rows(
    df: DataFrame, columns: Sequence[str], min_slices: int = 0
) -> tuple[DataFrame, int]:
    """Sample a few rows per slice, and return the sample with the slice count."""
    row_count = df.count()
    num_slices = max(
        target_slice_count(row_count, shuffle_partitions(df.sparkSession)), min_slices
    )
    return (
        df.select(*columns).sample(
            min(1.0, _SAMPLE_ROWS_PER_SLICE * num_slices / max(row_count, 1)), seed=0
        ),
        num_slices,
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str], min_slices: int = 0) -> DataFrame:
    """Return the keys that span more than one slice, with the number of salt values for each in ``_salts``.

    The result has at most :func:`target_slice_count` rows, or ``min_slices`` if that is larger.
    """
    salt_count = (
        F.ceil(F.count("*") / _SAMPLE_ROWS_PER_SLICE).cast("int").alias("_salts")
    )
    sample_df, num_slices = _sample_rows(df, keys, min_slices)
    hot_keys_df = sample_df.groupBy(*keys).agg(salt_count).filter(F.col("_salts") > 1)
    return hot_keys_df.orderBy(F.desc("_salts")).limit(num_slices)


class RangePartitioner:
    """Range-partitions rows by sort key into about :func:`target_slice_count` blocks of similar size.

    The range boundaries are embedded in the query plan as literals. A row's block therefore depends only on the row
    itself, and is deterministic across table scans and task retries.
    """

    def __init__(self, df: DataFrame, order: Sequence[str]) -> None:
        sample_df, num_slices = _sample_rows(df, order)
        sample_df = sample_df.orderBy(*order).limit(
            2 * _SAMPLE_ROWS_PER_SLICE * num_slices
        )
        sampled_keys = [
            row[0] for row in sample_df.select(F.to_json(F.struct(*order))).collect()
        ]
        self._halvings = (num_slices - 1).bit_length() if sampled_keys else 0
        num_blocks = 2**self._halvings
        self._cuts = [
            sampled_keys[i * len(sampled_keys) // num_blocks]
            for i in range(1, num_blocks)
        ]
        self._schema = sample_df.schema
        self._spark = df.sparkSession

    def assign(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's block ID, using a binary search unrolled into one compiled expression per level."""
        sort_key = F.struct(*self._schema.names)
        block_id = F.col(output_col)
        df = df.withColumn(output_col, F.lit(0))
        for level in range(self._halvings, 0, -1):
            stride = 2**level
            midpoints = self._constant(self._cuts[stride // 2 - 1 :: stride])
            df = df.withColumn(
                output_col, 2 * block_id + (midpoints[block_id] <= sort_key).cast("int")
            )
        return df

    def cut_points(self) -> DataFrame:
        """Return the range boundaries: the inclusive lower bound of every block except the first."""
        return self._spark.range(1, numPartitions=1).select(
            F.inline(self._constant(self._cuts))
        )

    def _constant(self, boundaries: Sequence[str]) -> Column:
        return F.from_json(F.lit(f"[{','.join(boundaries)}]"), ArrayType(self._schema))
