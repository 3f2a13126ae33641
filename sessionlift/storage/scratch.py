"""Intermediate tables stored in the cluster's shared checkpoint directory, so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import SparkContext, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sessionlift.functions.text import quoted
from sessionlift.session import shuffle_partitions, writing
from sessionlift.storage.files import create_temporary_folder, temporary_folder

_MAX_BUCKETS = 100_000

_scratch_roots: WeakKeyDictionary[SparkContext, dict[str, str]] = WeakKeyDictionary()
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="sessionlift-"))
    return (checkpoint_dir or sc.getCheckpointDir()).rstrip("/")


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job under the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{shared_folder(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"
    )


def _scratch_folder(spark: SparkSession) -> str:
    if scope_dir := _current_scope.get():
        return scope_dir
    shared_dir = shared_folder(spark)
    roots = _scratch_roots.setdefault(spark.sparkContext, {})
    if shared_dir not in roots:
        roots[shared_dir] = create_temporary_folder(spark, shared_dir, "scratch")
    return roots[shared_dir]


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path, cleaned up when the innermost :func:`scratch_scope` (or else the application) exits."""
    return f"{_scratch_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def _use_scratch_folder(folder: str) -> Iterator[None]:
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables created in this context when it exits.

    Yields a variant of :func:`materialize` that writes to the parent scope, so its tables outlive the context.
    """
    parent_dir = _scratch_folder(spark)
    with temporary_folder(spark, parent_dir, "scope") as scope_dir, _use_scratch_folder(
        scope_dir
    ):
        yield lambda df: _write_and_reload(df, f"{parent_dir}/{uuid.uuid4().hex}")


@contextmanager
def rolling_scope(
    spark: SparkSession,
) -> Iterator[Callable[[], AbstractContextManager[None]]]:
    """Bound scratch storage in loops of any length.

    Yields ``step``, a per-iteration context manager whose scratch tables are deleted once the next step completes.
    """
    parent_dir = _scratch_folder(spark)

    @contextmanager
    def step() -> Iterator[None]:
        with ExitStack() as current_stack:
            with _use_scratch_folder(
                current_stack.enter_context(temporary_folder(spark, parent_dir, "step"))
            ):
                yield
            previous_stack.close()
            previous_stack.push(current_stack.pop_all())

    with ExitStack() as previous_stack:
        yield step


def _write_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    with writing(df, partition_by) as writer:
        writer.parquet(path)
    reloaded_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return (
        reloaded_df.selectExpr(*map(quoted, df.columns))
        if partition_by
        else reloaded_df
    )


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to scratch storage and truncate its lineage. Later reads can prune columns and partitions."""
    return _write_and_reload(df, scratch_path(df.sparkSession), partition_by)


def bucketed(
    df: DataFrame, keys: Sequence[str], num_buckets: int | None = None
) -> DataFrame:
    """Like :func:`materialize`, but bucketed and sorted by ``keys``, with one file per bucket.

    ``num_buckets`` defaults to the shuffle partition count. Tables with the same keys and bucket count join without
    a shuffle. Spark tracks bucketing only for catalog tables, so a table is registered until its files are resolved.
    """
    spark = df.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    num_buckets = min(num_buckets or shuffle_partitions(spark), _MAX_BUCKETS)
    try:
        with writing(df.repartition(num_buckets, *keys)) as writer:
            writer.bucketBy(num_buckets, *keys).sortBy(*keys).saveAsTable(
                table_name, "parquet", path=scratch_path(spark)
            )
        return spark.table(table_name).selectExpr(*map(quoted, df.columns))
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserves the exact partitioning and row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context. Lineage is retained, so lost blocks are recomputed."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, such as per-fold scores, without needing a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
