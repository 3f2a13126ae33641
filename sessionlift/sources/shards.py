"""Read and write checkpoints split into contiguous shards of nearly equal size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlift.operators.windows import with_position
from sessionlift.storage.tables import Table


def write_sharded(
    df: DataFrame, path: str, num_shards: int, order_by: Sequence[str]
) -> None:
    """Overwrite the checkpoint at ``path`` with ``df``, sharded in ``order_by`` order.

    If the rows do not divide evenly, the first shards get one extra row each. A shard is a directory that any number
    of tasks can write to, so the shard count does not limit parallelism.
    """
    if num_shards < 1:
        raise ValueError(f"A checkpoint needs at least one shard, not {num_shards}")
    shard_size, remainder = divmod(df.count(), num_shards)
    shard_expr = f"IF(_position < {remainder * (shard_size + 1)}, _position DIV {shard_size + 1}, (_position - {remainder}) DIV {max(shard_size, 1)})"
    sharded_df = with_position(df, order_by, "_position").withColumn(
        "shard", F.expr(shard_expr).cast("int")
    )
    Table(df.sparkSession, path).write(sharded_df.drop("_position"), ["shard"])


def read_sharded(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read all shards with their ``shard`` number, or only ``columns`` if given."""
    checkpoint_df = Table(spark, path).read()
    return checkpoint_df if columns is None else checkpoint_df.select(*columns)
