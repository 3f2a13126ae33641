"""Shared helpers for multi-step Spark operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlift.session import using_settings
from sessionlift.storage.scratch import scratch_scope

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a :func:`scratch_scope` that forces skew join optimization and deletes shuffle files of stored steps."""
    with using_settings(spark, _STEP_SETTINGS), scratch_scope(spark) as persist_result:
        yield persist_result


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join an aggregate back to its source rows on the integer ``key``, allowing Spark to split skewed partitions.

    Skew join optimization only applies when both sides come directly from a shuffle. Joining on the key itself would
    reuse the aggregate's partitioning, so its bitwise complement is used as the join key instead.
    """
    agg_df = agg_df.withColumn("complement", F.bitwise_not(key)).drop(key)
    return df.join(agg_df, F.bitwise_not(key) == F.col("complement"), how).drop(
        "complement"
    )


def assign_tile_ids(
    salt: Column, grid_cols: Column, grid_rows: Column
) -> tuple[Column, Column]:
    """Return the tile ids to replicate a record to: a grid column for one side of a join and a grid row for the other.

    Each grid column and grid row share exactly one tile, so inputs of any size are joined in blocks of bounded size.
    """
    row_start = F.pmod(salt, grid_rows) * grid_cols
    return F.sequence(
        F.pmod(salt, grid_cols), grid_cols * grid_rows - 1, grid_cols
    ), F.sequence(row_start, row_start + grid_cols - 1)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return F.transform(F.array(value), body)[0]


def packed_literal(constant: Column) -> Column:
    """Convert a large constant array to a literal backed by a single byte buffer.

    Constant folding would produce many objects instead. Every task would have to deserialize them, and they would be
    printed in every plan description, of which the application retains several per query. Spark only exposes this
    kind of literal on the JVM side.
    """
    spark = SparkSession.active()
    jdf = spark.sql("VALUES (0)").select(constant.alias("constant"))._jdf
    packed_array = jdf.queryExecution().executedPlan().executeCollect()[0].getArray(0)
    literal_cls = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.expressions.Literal"
    )
    to_java_column = getattr(
        spark._jvm, "org.apache.spark.sql.classic.ExpressionUtils"
    ).column
    return Column(
        to_java_column(literal_cls(packed_array, jdf.schema().head().dataType()))
    )


def concat_binary(chunks: Column) -> Column:
    """Concatenate an array of binary values in linear time."""
    return F.array_join(chunks.cast("array<string>"), "").cast("binary")
