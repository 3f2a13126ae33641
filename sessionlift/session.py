"""Spark session configuration for the CLI and tests."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from statistics import median_low

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Streaming queries retain state for every key indefinitely, which does not fit on the JVM heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# The JVM does not JIT-compile methods over 8000 bytes, and whole-stage codegen exceeds that on wide rows.
CODEGEN_METHOD_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# Dictionary-encoding hundreds of Parquet columns thrashes the CPU cache. Plain encoding trades file size for speed.
PLAIN_ENCODING_CONF = {"parquet.enable.dictionary": "false"}
# Spark falls back to sorting at this many open files. A boolean partition column (true, false, null) stays below it.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_AQE_INITIAL_PARTITIONS_KEY = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
# AQE coalesces partitions by compressed size, but narrow rows are over ten times larger in memory.
_SMALL_ADVISORY_SIZE_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}

# These settings only affect speed, memory and disk usage: job results are the same on any Spark session.
_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A training run generates several hundred classes, many of which are reused across levels, presets and trials.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing a call site per expression takes seconds on tables with hundreds of columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **ROCKSDB_STATE_STORE_CONF,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("sessionlift").config(
        map={**_DEFAULT_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    return int(
        spark.conf.get(
            _AQE_INITIAL_PARTITIONS_KEY, spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        )
    )


def scaled_shuffle_partitions(
    materialized_df: DataFrame, rows_per_task: int
) -> AbstractContextManager[None]:
    """Temporarily scale up :func:`shuffle_partitions` to at most ``rows_per_task`` rows of the input per partition.

    Within the context, AQE coalesces only very small partitions, since coalescing would defeat that limit.
    """
    base_partitions = shuffle_partitions(materialized_df.sparkSession)
    num_partitions = base_partitions * math.ceil(
        materialized_df.count() / (base_partitions * rows_per_task)
    )
    overrides = dict.fromkeys(
        [_SHUFFLE_PARTITIONS_KEY, _AQE_INITIAL_PARTITIONS_KEY], str(num_partitions)
    )
    return using_settings(
        materialized_df.sparkSession,
        _SMALL_ADVISORY_SIZE_CONF
        | (overrides if num_partitions > base_partitions else {}),
    )


def storage_memory_bytes(spark: SparkSession) -> int:
    """Estimate the total storage memory across executors. The driver is counted only in local mode."""
    sizes = [
        info.totalOnHeapStorageMemory()
        for info in spark._jsc.sc().statusTracker().getExecutorInfos()
    ]
    return median_low(sizes or [0]) * max(len(sizes) - 1, 1)


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous = {
        key: spark.conf.get(key, None)
        for key, value in settings.items()
        if spark.conf.get(key, None) != value
    }
    for key in previous:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def writing(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrameWriter]:
    """Yield a writer for ``df`` with settings tuned for wide rows.

    When partitioning by a single boolean column, each task keeps one file open per value instead of sorting its rows.
    """
    is_boolean_partition = [dict(df.dtypes).get(name) for name in partition_by] == [
        "boolean"
    ]
    with using_settings(
        df.sparkSession,
        CODEGEN_METHOD_LIMIT_CONF
        | (_CONCURRENT_WRITERS_CONF if is_boolean_partition else {}),
    ):
        yield df.write.partitionBy(list(partition_by))
