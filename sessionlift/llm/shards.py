"""Helpers for running vectorized code on executors over shards: Arrow batch slices of a few megabytes each."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sessionlift.llm.arrays import to_binary_array, run_start_mask, lengths_to_offsets

SHARD_BYTES = 3 * 2**20
BUCKET_SCHEMA = "bucket long, records binary"

Columns = Mapping[str, Any]
ShardFunction = Callable[[pa.RecordBatch], Columns]


def _iter_shards(
    batch: pa.RecordBatch, size_col: str, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into shards of at most ``shard_bytes``, not counting each shard's last row."""
    offsets = lengths_to_offsets(pc.binary_length(batch[size_col]).to_numpy())
    target_bytes = offsets[-1] // (offsets[-1] // shard_bytes + 1) + 1
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(offsets[:-1] // target_bytes)), len(batch)]
    ):
        yield batch.slice(start, end - start)


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from lists, NumPy arrays or Arrow arrays."""
    return pa.RecordBatch.from_pydict(
        {name: columns[name] for name in schema.names}
    ).cast(schema)


def map_shards(
    df: DataFrame,
    func: ShardFunction,
    schema: str | StructType,
    size_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Map each shard to any number of rows with ``func``. Shards are sized by the binary column ``size_col``."""
    output_schema = arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in _iter_shards(batch, size_col, shard_bytes):
                yield to_record_batch(func(shard), output_schema)

    return df.mapInArrow(map_batches, schema)


def apply_shard_udf(
    func: ShardFunction, schema: str, shard_bytes: int = SHARD_BYTES, **inputs: Column
) -> Column:
    """Compute a struct column by applying ``func`` to shards of ``inputs``, which must include a binary ``text``."""
    output_schema = arrow_schema(schema)
    names = list(inputs)

    def apply(*arrays: pa.Array) -> pa.Array:
        shards = _iter_shards(
            pa.RecordBatch.from_arrays(list(arrays), names), "text", shard_bytes
        )
        return pa.concat_arrays(
            [
                to_record_batch(func(shard), output_schema).to_struct_array()
                for shard in shards
            ]
        )

    # Mark the UDF nondeterministic, or a filter on its result would be pushed down and evaluate it a second time.
    return F.arrow_udf(apply, schema).asNondeterministic()(*inputs.values())


def bucketed(records: np.ndarray, bucket_ids: np.ndarray) -> Columns:
    """Pack fixed-width records into one :data:`BUCKET_SCHEMA` row per bucket to avoid per-row shuffle overhead."""
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    sizes = np.diff(starts, append=len(order))
    return {
        "bucket": bucket_ids[order[starts]],
        "records": to_binary_array(records.take(order, axis=0), sizes),
    }
