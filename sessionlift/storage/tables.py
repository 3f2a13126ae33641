"""Versioned output directories with atomic commits.

Each write goes to a new subdirectory (a part), then a numbered commit file lists the parts that make up the result.
Readers use the latest commit, so an interrupted job leaves either the old or the new version, reruns add no duplicates,
and a job can read a table while writing its next version. Committed data is never overwritten or deleted.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import reduce
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionlift.functions.text import quoted
from sessionlift.session import shuffle_partitions, writing
from sessionlift.storage.files import (
    create_json,
    exists,
    list_names,
    move,
    read_json,
    stored_bytes,
    temporary_folder,
)

CommitMetadata = Mapping[str, Any]
RowFilter = Callable[[DataFrame], DataFrame]

_MANAGED_ENTRY_PATTERN = re.compile(r"_commits|v\d+-[0-9a-f]{8}")
_COMPACTION_RATIO = 0.25
_MAX_KEY_BUCKETS = 2**16
_BUCKETS_MARKER = "/buckets-"


def all_rows(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged. This is the default row filter."""
    return df


class VersionedFolder:
    """A directory whose current contents are defined by its latest commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""

        def is_uncommitted(version: int) -> bool:
            return not exists(self.spark, self._commit_file(version))

        # Versions are contiguous, so an exponential search avoids listing a long-running stream's commit history.
        upper_bound = next(2**power for power in count() if is_uncommitted(2**power))
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_uncommitted
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return exists(self.spark, self._commit_file(1))

    def is_foreign(self) -> bool:
        """Return whether the path is a file, or a directory with no commits that another tool has written to."""
        return not self.exists() and not all(
            map(_MANAGED_ENTRY_PATTERN.fullmatch, list_names(self.spark, self.path))
        )

    def notes(self) -> dict[str, Any]:
        """Return the metadata of the latest commit."""
        version = self.version()
        if not version:
            raise FileNotFoundError(f"Nothing finished is stored at {self.path}")
        return read_json(self.spark, self._commit_file(version))

    def has_notes(self, notes: CommitMetadata) -> bool:
        """Return whether a commit exists and the latest one's metadata contains every entry in ``notes``."""
        return self.exists() and notes.items() <= self.notes().items()

    def begin(self) -> str:
        """Return a unique subdirectory name for the next version."""
        return f"v{self.version() + 1:06d}-{uuid.uuid4().hex[:8]}"

    def commit(self, part: str, notes: CommitMetadata) -> None:
        """Commit the version started as ``part``. Fails if a concurrent writer committed first."""
        version = int(part[1:].partition("-")[0])
        create_json(
            self.spark,
            self._commit_file(version),
            {"parts": [part], **notes, "id": part},
        )

    def folders(self) -> list[str]:
        """Return the subdirectories that make up the current version."""
        return [f"{self.path}/{part}" for part in self.notes()["parts"]]

    def obsolete_folders(self) -> list[str]:
        """Return the subdirectories of superseded or abandoned versions, for a retention policy to delete."""
        metadata = self.notes()
        active_dirs = {part.partition("/")[0] for part in metadata["parts"]}
        older_dirs = [
            name
            for name in list_names(self.spark, self.path)
            if "v" < name < metadata["id"]
        ]
        return [f"{self.path}/{name}" for name in older_dirs if name not in active_dirs]

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/_commits/{version:06d}.json"


def write_metadata(spark: SparkSession, path: str, metadata: CommitMetadata) -> None:
    """Commit small key-value metadata, such as feature lists. Read it back with ``VersionedFolder.notes``."""
    folder = VersionedFolder(spark, path)
    folder.commit(folder.begin(), {**metadata, "parts": []})


class _ParquetFolder(VersionedFolder):
    """A versioned directory of Parquet files whose commits record the schema."""

    def read(self, row_filter: RowFilter = all_rows) -> DataFrame:
        """Read the current snapshot and apply ``row_filter``. Later writes do not affect the result."""
        metadata = self.notes()
        return row_filter(
            self._scan(metadata["parts"], StructType.fromJson(metadata["schema"]))
        )

    def _write_part(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        part = self.begin()
        with writing(df, partition_by) as writer:
            writer.parquet(f"{self.path}/{part}")
        return part

    def _commit_parts(
        self,
        part: str,
        parts: Sequence[str],
        schema: StructType,
        notes: CommitMetadata | None,
    ) -> None:
        self.commit(
            part, {**(notes or {}), "parts": list(parts), "schema": schema.jsonValue()}
        )

    def _parts(self) -> list[str]:
        return self.notes()["parts"] if self.exists() else []

    def _scan(self, parts: Sequence[str], schema: StructType) -> DataFrame:
        paths = [f"{self.path}/{part}" for part in parts]
        return (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .selectExpr(*map(quoted, schema.names))
        )


class Table(_ParquetFolder):
    """A table that supports atomic overwrites and batch appends."""

    def write(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        notes: CommitMetadata | None = None,
    ) -> DataFrame:
        """Overwrite the table and return the new snapshot. ``notes`` is committed atomically with the rows."""
        part = self._write_part(df, partition_by)
        self._commit_parts(part, [part], df.schema, notes)
        return self.read()

    def append(
        self, df: DataFrame, notes: CommitMetadata | None = None, merge_parts: int = 16
    ) -> None:
        """Append the rows of ``df``, using tiered compaction.

        Once ``merge_parts`` parts hold the same number of batches, they are compacted into one. The part count and
        write amplification therefore grow only logarithmically with the number of batches.
        """
        previous_commit = self.notes() if self.exists() else {"parts": []}
        parts = [*previous_commit["parts"], self._write_part(df)]
        batch_counts = [
            *previous_commit.get("part_batches", [0] * len(previous_commit["parts"])),
            1,
        ]
        while True:
            self._commit_parts(
                parts[-1],
                parts,
                df.schema,
                {**(notes or {}), "part_batches": batch_counts},
            )
            if (
                merge_parts < 2
                or batch_counts[-merge_parts:] != batch_counts[-1:] * merge_parts
            ):
                return
            parts[-merge_parts:] = [
                self._write_part(self._scan(parts[-merge_parts:], df.schema))
            ]
            batch_counts[-merge_parts:] = [sum(batch_counts[-merge_parts:])]


class ColumnGroups(VersionedFolder):
    """An arbitrarily wide table, stored as column groups that share a row key and are committed together."""

    def write(self, groups: Iterable[DataFrame]) -> None:
        """Overwrite all column groups."""
        part, group_parts = self.begin(), []
        for index, group_df in enumerate(groups):
            group_parts.append(f"{part}/columns-{index:05d}")
            group_df.write.parquet(f"{self.path}/{group_parts[-1]}")
        self.commit(part, {"parts": group_parts})

    def read(self) -> list[DataFrame]:
        """Read the column groups in the order they were written."""
        return [self.spark.read.parquet(folder) for folder in self.folders()]


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Each upsert adds a delta layer over the base layer. Once ``max_layers`` deltas accumulate they are compacted
    together. The base is rewritten only when the deltas reach a quarter of its size.

    Layers several times larger than ``bucket_bytes`` are hash-partitioned on ``bucket_keys`` (all keys by default)
    into directories of about that size, so a batch needs to read only the buckets containing its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_layers: int = 16,
        bucket_keys: Sequence[str] | None = None,
        bucket_bytes: int = 16 * 2**20,
    ) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)
        self.max_layers = max_layers
        self.bucket_keys = list(bucket_keys or keys)
        self.bucket_bytes = bucket_bytes

    def write(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        notes: CommitMetadata | None = None,
    ) -> DataFrame:
        """Overwrite the table and return the new snapshot. The table can only be partitioned by its buckets."""
        if partition_by:
            raise ValueError("A keyed table is partitioned by its buckets alone")
        part = self._write_layer(df)
        self._commit_parts(part, [part], df.schema, notes)
        return self.read()

    def upsert(
        self, updates_df: DataFrame, notes: CommitMetadata | None = None
    ) -> None:
        """Insert or replace the rows of ``updates_df``, which must have unique keys."""
        part = self._write_layer(updates_df)
        layers = [*self._parts(), part]
        self._commit_parts(part, layers, updates_df.schema, notes)
        if len(layers) > self.max_layers:
            self._compact(layers[0], layers[1:], updates_df.schema, notes)

    def read(
        self, row_filter: RowFilter = all_rows, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key. ``row_filter`` runs before layers are merged, so it may only use key columns.

        ``near`` is a materialized DataFrame of bucket keys used for bucket pruning. If given, only rows with those
        keys are guaranteed to be present and up to date.
        """
        metadata = self.notes()
        schema = StructType.fromJson(metadata["schema"])
        base_df, *delta_dfs = (
            row_filter(self._scan(dirs, schema))
            for dirs in self._folders_near(near, metadata["parts"], schema)
        )
        if not delta_dfs:
            return base_df
        updates_df = reduce(DataFrame.union, delta_dfs)
        unchanged_df = base_df.join(
            updates_df,
            [base_df[key].eqNullSafe(updates_df[key]) for key in self.keys],
            "left_anti",
        )
        return unchanged_df.union(self._newest(delta_dfs))

    def _bucket(self, num_buckets: int, schema: StructType) -> Column:
        key_cols = (F.col(key).cast(schema[key].dataType) for key in self.bucket_keys)
        return F.pmod(F.xxhash64(*key_cols), F.lit(num_buckets)).alias("key_bucket")

    def _layout(self, num_buckets: int) -> str:
        """Return the path suffix that encodes a bucketed layer's bucket count and bucket keys."""
        return f"{_BUCKETS_MARKER}{num_buckets}-by-{'-'.join(self.bucket_keys)}"

    def _buckets_of(self, part: str) -> int:
        """Return a layer's bucket count, or 1 if it is unbucketed or bucketed by different keys."""
        num_buckets = int(part.partition(_BUCKETS_MARKER)[2].partition("-")[0] or 1)
        return num_buckets if part.endswith(self._layout(num_buckets)) else 1

    def _folders_near(
        self, near: DataFrame | None, parts: Sequence[str], schema: StructType
    ) -> list[list[str]]:
        """Return the directories to read for each layer after bucket pruning.

        Bucket counts are powers of two, so bucket ids for the largest count determine those for all smaller counts.
        """
        max_buckets = max(map(self._buckets_of, parts))
        if near is None or max_buckets == 1:
            return [[part] for part in parts]
        bucket_ids = [
            row[0]
            for row in near.select(self._bucket(max_buckets, schema))
            .distinct()
            .collect()
        ]

        def prune_buckets(part: str) -> list[str]:
            num_buckets = self._buckets_of(part)
            bucket_dirs = sorted(
                {
                    f"{part}/key_bucket={bucket_id % num_buckets}"
                    for bucket_id in bucket_ids
                }
            )
            if len(bucket_dirs) == num_buckets:
                return [part]
            return [
                name
                for name in bucket_dirs
                if exists(self.spark, f"{self.path}/{name}")
            ]

        return list(map(prune_buckets, parts))

    def _write_layer(self, df: DataFrame, expected_bytes: int = 0) -> str:
        """Write a layer, bucketing it if large. Unless it is expected to be large, stage it to measure its size."""
        part = self.begin()
        if expected_bytes >= 2 * self.bucket_bytes:
            return self._write_buckets(df, part, expected_bytes)
        with temporary_folder(self.spark, self.path, "draft") as staging_dir:
            staging_path = f"{staging_dir}/rows"
            df.write.parquet(staging_path)
            size_bytes = stored_bytes(self.spark, staging_path)
            if size_bytes >= 2 * self.bucket_bytes:
                return self._write_buckets(
                    self.spark.read.schema(df.schema).parquet(staging_path),
                    part,
                    size_bytes,
                )
            move(self.spark, staging_path, f"{self.path}/{part}")
            return part

    def _write_buckets(self, df: DataFrame, part: str, size_bytes: int) -> str:
        num_buckets = min(
            2 ** ((size_bytes // self.bucket_bytes).bit_length() - 1), _MAX_KEY_BUCKETS
        )
        # Rebalancing writes one file per small bucket and splits buckets skewed by a hot visitor across tasks.
        rebalanced_df = df.select("*", self._bucket(num_buckets, df.schema)).hint(
            "rebalance", "key_bucket"
        )
        rebalanced_df.write.partitionBy("key_bucket").parquet(
            f"{self.path}/{part}{self._layout(num_buckets)}"
        )
        return part + self._layout(num_buckets)

    def _newest(self, layer_dfs: Sequence[DataFrame]) -> DataFrame:
        combined_df = reduce(
            DataFrame.union,
            (df.withColumn("_layer", F.lit(i)) for i, df in enumerate(layer_dfs)),
        )
        latest_row = F.max_by(F.struct(*layer_dfs[0].columns), "_layer").alias("_row")
        return combined_df.groupBy(*self.keys).agg(latest_row).select("_row.*")

    def _compact(
        self,
        base: str,
        deltas: Sequence[str],
        schema: StructType,
        notes: CommitMetadata | None,
    ) -> None:
        base_bytes, *delta_bytes = (
            stored_bytes(self.spark, f"{self.path}/{part}") for part in (base, *deltas)
        )
        if self.max_layers < 2 or sum(delta_bytes) >= _COMPACTION_RATIO * base_bytes:
            parts = [self._write_layer(self.read(), base_bytes + sum(delta_bytes))]
        else:
            latest_df = self._newest([self._scan([delta], schema) for delta in deltas])
            parts = [base, self._write_layer(latest_df, sum(delta_bytes))]
        self._commit_parts(parts[-1], parts, schema, notes)


class PartitionedTable(_ParquetFolder):
    """A table partitioned by a string column, such as the date, with support for dynamic partition overwrite."""

    def __init__(self, spark: SparkSession, path: str, partition_col: str) -> None:
        super().__init__(spark, path)
        value = F.col(partition_col)
        # Hash values that would make an unsafe or ambiguous directory name.
        self._label = F.when(value.rlike(r"\A[0-9-]{1,20}\z"), value).otherwise(
            F.md5(value)
        )

    def write(self, df: DataFrame) -> None:
        """Overwrite all partitions."""
        self.replace_partitions(df, self.partitions())

    def partitions(self, since: str = "") -> set[str]:
        """Return the current partition values, optionally only those written after commit id ``since``."""
        return {
            _parse_partition_value(part)
            for part in self._parts()
            if part.partition("/")[0] > since
        }

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return {row[0] for row in df.select(self._label).distinct().collect()}

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions without listing the other partition directories."""
        metadata = self.notes()
        parts = [
            part
            for part in metadata["parts"]
            if _parse_partition_value(part) in partitions
        ]
        return self._scan(parts, StructType.fromJson(metadata["schema"]))

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, and drop any of ``partitions`` that have no rows in ``df``."""
        # Range partitioning writes one file per small partition and splits large partitions across tasks.
        labelled_df = df.withColumn("partition", self._label)
        repartitioned_df = labelled_df.repartitionByRange(
            shuffle_partitions(self.spark), "partition", F.xxhash64(*df.columns)
        )
        part = self._write_part(repartitioned_df, ["partition"])
        new_dirs = [
            name
            for name in list_names(self.spark, f"{self.path}/{part}")
            if name.startswith("partition=")
        ]
        replaced_partitions = {*partitions, *map(_parse_partition_value, new_dirs)}
        retained_parts = [
            old_part
            for old_part in self._parts()
            if _parse_partition_value(old_part) not in replaced_partitions
        ]
        self._commit_parts(
            part,
            retained_parts + [f"{part}/{name}" for name in new_dirs],
            df.schema,
            None,
        )


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
