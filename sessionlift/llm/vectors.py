"""Shared helpers for the embedding operators: vector validation, conversion, and tiled joins of queries and rows.

Embeddings are the rows of any DataFrame with an integer ``vec_id`` and a numeric array ``embedding``. A vector is
*invalid* if it is null or contains a null or non-finite element. Shorter vectors are padded with zeros.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlift.llm.shards import Columns, arrow_schema, to_record_batch
from sessionlift.llm.steps import assign_tile_ids
from sessionlift.storage.scratch import create_small_df

MAX_CELLS = 2**16

_MAX_TASKS = 2**15


def is_valid_vector(vector: str | Column = "embedding") -> Column:
    """Return whether the vector is non-null and all its elements are finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), F.lit(False)
    )


def quantize_vector(scale: int, vector: str | Column = "embedding") -> Column:
    """Multiply each element by ``scale`` and floor it to a long, so that sums and products are exact."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def deduplicate_by_id(df: DataFrame, **fields: Column) -> DataFrame:
    """Return ``vec_id`` and ``fields`` for each non-null id, keeping the row with the smallest field values."""
    selected = df.select(
        F.col("vec_id").cast("long"),
        *(value.alias(name) for name, value in fields.items()),
    )
    deduped = (
        selected.filter(F.col("vec_id").isNotNull())
        .groupBy("vec_id")
        .agg(F.min(F.struct(*fields)).alias("chosen"))
    )
    return deduped.select("vec_id", "chosen.*")


def max_vector_length(*vectors: pa.Array | pa.ChunkedArray) -> int:
    """Return the length of the longest vector across the given columns."""
    return max(pc.max(pc.list_value_length(column)).as_py() or 0 for column in vectors)


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Stack vectors into a matrix, truncating or zero-padding each to ``width``. Null vectors become rows of zeros."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def map_tiles(
    queries: DataFrame,
    rows: DataFrame,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
    query_block: int,
    row_block: int,
) -> DataFrame:
    """Apply ``func`` to pairs of query and row blocks (tiles), covering each query-row pair within a cell exactly once.

    Both inputs must be materialized and have a ``vec_id`` and an integer ``cell`` below :data:`MAX_CELLS`. Each cell is
    split into blocks according to its own size, so a tile has at most roughly ``query_block`` queries and ``row_block``
    rows, regardless of skew. Neither side is broadcast.
    """
    cell_counts = (df.groupBy("cell").count() for df in (queries, rows))
    layout, num_tiles = [], 0
    for cell, num_queries, num_rows in sorted(
        DataFrame.join(*cell_counts, "cell").collect()
    ):
        num_query_blocks = math.ceil(num_queries / query_block)
        num_row_blocks = math.ceil(num_rows / row_block)
        layout.append((cell, num_tiles, num_query_blocks, num_row_blocks))
        num_tiles += num_query_blocks * num_row_blocks
    grid = F.broadcast(
        create_small_df(
            rows.sparkSession, layout, "cell int, first_tile int, across int, down int"
        )
    )
    output_schema = arrow_schema(schema)

    def partition_by_tile(df: DataFrame, tile_offsets: Column) -> DataFrame:
        replicated = df.join(grid, "cell").withColumn("place", F.explode(tile_offsets))
        tiled = replicated.select(
            *df.columns,
            (F.col("first_tile") + F.col("place")).cast("int").alias("tile"),
        )
        return tiled.repartitionById(min(max(num_tiles, 1), _MAX_TASKS), "tile")

    def process_tile(tile_queries: pa.Table, tile_rows: pa.Table) -> pa.Table:
        batches = (
            [to_record_batch(func(tile_queries, tile_rows), output_schema)]
            if len(tile_queries) and len(tile_rows)
            else []
        )
        return pa.Table.from_batches(batches, output_schema)

    left, right = map(
        partition_by_tile,
        (queries, rows),
        assign_tile_ids(F.xxhash64("vec_id"), F.col("across"), F.col("down")),
    )
    return (
        left.groupBy("tile")
        .cogroup(right.groupBy("tile"))
        .applyInArrow(process_tile, schema)
    )
