"""Skew-safe window functions for groups of any size.

A standard window processes an entire group, such as all sessions from a shared kiosk, in a single task. This module
range-partitions the table into similarly sized blocks and evaluates windows within each block. The few groups that
span a block boundary get one partial aggregate row per block, which is merged into their results. Rows are shuffled
once.

The input is scanned several times, a few columns at a time; materialize it first if it is expensive to compute.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sessionlift.functions.calendar import hours_since
from sessionlift.operators.joins import null_safe_join
from sessionlift.operators.skew import RangePartitioner


class SkewSafeWindow:
    """Replacement for ``Window.partitionBy(keys).orderBy(order)``; ``keys`` plus ``order`` must be a unique key.

    Build expressions from the window methods and pass them to :meth:`with_columns`::

        window = SkewSafeWindow(df, ["visitor"], ["start", "row_id"])
        window.with_columns(gap=F.col("start") - window.lag("start"))
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self._df = df
        self._keys = list(keys)
        self._order = F.struct(*order)
        self._blocks = RangePartitioner(df, [*keys, *order])
        self._piece = Window.partitionBy("_block", *keys).orderBy(*order)
        self._pieces = Window.partitionBy(*keys).orderBy("_block")
        self._summaries: list[Column] = []
        self._carries: list[Column] = []

    def position(self) -> Column:
        """Return the zero-based row number within the group."""
        preceding_blocks = self._pieces.rowsBetween(Window.unboundedPreceding, -1)
        offset = self._carry(F.sum(self._summary(F.count("*"))).over(preceding_blocks))
        return F.coalesce(offset, F.lit(0)) + F.row_number().over(self._piece) - 1

    def running_sum(self, column: str) -> Column:
        """Return the group's cumulative sum, including the current row. The column must not contain nulls."""
        preceding_blocks = self._pieces.rowsBetween(Window.unboundedPreceding, -1)
        offset = self._carry(F.sum(self._summary(F.sum(column))).over(preceding_blocks))
        running_window = self._piece.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.coalesce(offset, F.lit(0)) + F.sum(column).over(running_window)

    def lag(self, column: str) -> Column:
        """Return the value from the previous row in the group."""
        value_struct = F.struct(F.col(column).alias("value"))
        prev_block_last = self._carry(
            F.lag(self._summary(F.max_by(value_struct, self._order))).over(self._pieces)
        )
        return F.coalesce(F.lag(value_struct).over(self._piece), prev_block_last)[
            "value"
        ]

    def lead(self, column: str) -> Column:
        """Return the value from the next row in the group."""
        value_struct = F.struct(F.col(column).alias("value"))
        next_block_first = self._carry(
            F.lead(self._summary(F.min_by(value_struct, self._order))).over(
                self._pieces
            )
        )
        return F.coalesce(F.lead(value_struct).over(self._piece), next_block_first)[
            "value"
        ]

    def max(self, column: str) -> Column:
        """Return the maximum value in the group."""
        cross_block_max = self._carry(
            F.max(self._summary(F.max(column))).over(_unbounded_frame(self._pieces))
        )
        return F.coalesce(
            cross_block_max, F.max(column).over(_unbounded_frame(self._piece))
        )

    def mean(self, column: str) -> Column:
        """Return the mean of the group's non-null values."""
        total = F.sum(self._summary(F.sum(F.col(column).cast("double")))).over(
            _unbounded_frame(self._pieces)
        )
        count = F.sum(self._summary(F.count(column))).over(
            _unbounded_frame(self._pieces)
        )
        return F.coalesce(
            self._carry(F.try_divide(total, count)),
            F.avg(column).over(_unbounded_frame(self._piece)),
        )

    def with_columns(
        self, enriched_df: DataFrame | None = None, /, **columns: Column
    ) -> DataFrame:
        """Return the input DataFrame with ``columns`` added.

        If given, ``enriched_df`` is used instead and must hold the same rows with additional columns. It is scanned
        only once, so it can be expensive to compute.
        """
        # At most two groups per block cross its boundaries, which bounds the size of both broadcasts.
        boundary_keys_df = F.broadcast(self._blocks.cut_points().select(*self._keys))
        boundary_groups_df = self._blocks.assign(
            null_safe_join(self._df, boundary_keys_df, self._keys, "left_semi"),
            "_block",
        )
        partial_aggs_df = boundary_groups_df.groupBy("_block", *self._keys).agg(
            *self._summaries
        )
        cross_block_df = F.broadcast(
            partial_aggs_df.select("_block", *self._keys, *self._carries)
        )
        partitioned_df = self._blocks.assign(
            self._df if enriched_df is None else enriched_df, "_block"
        )
        joined_df = null_safe_join(
            partitioned_df, cross_block_df, ["_block", *self._keys]
        )
        return joined_df.withColumns(columns).drop(
            *set(cross_block_df.columns) - set(self._keys)
        )

    def _summary(self, agg_expr: Column) -> Column:
        name = f"_summary_{len(self._summaries)}"
        self._summaries.append(agg_expr.alias(name))
        return F.col(name)

    def _carry(self, cross_block_expr: Column) -> Column:
        name = f"_carry_{len(self._carries)}"
        self._carries.append(cross_block_expr.alias(name))
        return F.col(name)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_position(
    df: DataFrame, order: Sequence[str], output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive zero-based row numbers sorted by ``order``, either globally or within each ``keys`` group."""
    if keys:
        window = SkewSafeWindow(df, keys, order)
        return window.with_columns(**{output_col: window.position()})
    partitioned_df = RangePartitioner(df, order).assign(df, "_block")
    block_sizes = dict(partitioned_df.groupBy("_block").count().collect())
    offsets = accumulate(
        (
            block_sizes.get(block_id, 0)
            for block_id in range(max(block_sizes, default=0))
        ),
        initial=0,
    )
    block_offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        F.col("_block")
    ]
    index_in_block = (
        F.row_number().over(Window.partitionBy("_block").orderBy(*order)) - 1
    )
    return partitioned_df.withColumn(output_col, block_offset + index_in_block).drop(
        "_block"
    )


def gap_columns(
    window: SkewSafeWindow, time_col: str, fill: int | None = None
) -> dict[str, Column]:
    """Build ``prev_gap`` and ``next_gap``: the row's time minus the previous or next row's, floored to hours."""
    return {
        "prev_gap": hours_since(F.col(time_col), window.lag(time_col), fill),
        "next_gap": hours_since(F.col(time_col), window.lead(time_col), fill),
    }


def add_session_gaps(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order: Sequence[str],
    fill: int | None = None,
) -> DataFrame:
    """Add both :func:`gap_columns` in one pass; ``time_col`` is in epoch seconds."""
    window = SkewSafeWindow(df, keys, order)
    return window.with_columns(**gap_columns(window, time_col, fill))


def add_previous_session_gap(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order: Sequence[str],
    fill: int | None = None,
) -> DataFrame:
    """Add ``prev_gap``, the hours since the previous row in the group."""
    return add_session_gaps(df, keys, time_col, order, fill).select(
        *df.columns, "prev_gap"
    )
