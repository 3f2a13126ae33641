"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from sessionlift.operators.bloom import build_bloom_filter
from sessionlift.operators.skew import find_hot_keys
from sessionlift.schema import ROW_ID
from sessionlift.storage.scratch import materialize
from sessionlift.storage.tables import KeyedTable, RowFilter

BROADCAST_BYTES_CONF = "spark.sessionlift.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 32


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a lookup table broadcast to each executor."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES)))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an expression for the approximate in-memory size of a row, in bytes."""
    size = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("long")
    for name, dtype in df.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            size += F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
    return size


def fits_broadcast(df: DataFrame) -> bool:
    """Check in one pass whether a materialized DataFrame is within :func:`broadcast_limit`."""
    return (df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0) <= broadcast_limit(
        df.sparkSession
    )


def null_safe_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``df``."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join that salts the rows of each hot key and replicates its lookup row once per salt."""
    hot_keys = F.broadcast(materialize(find_hot_keys(df, keys)))
    num_salts = F.coalesce("_salts", F.lit(1))
    # The salt must be deterministic across task retries, which is not guaranteed for recomputed doubles.
    stable_cols = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, IntegralType | StringType)
    )
    # Hash only the row id when available, so that Spark can still prune the other columns.
    row_hash = (
        F.xxhash64(ROW_ID)
        if ROW_ID in df.columns and ROW_ID not in keys
        else F.xxhash64(*keys, *stable_cols)
    )
    salted = null_safe_join(df, hot_keys, keys).withColumn(
        "_salt", F.pmod(row_hash, num_salts).cast("int")
    )
    replicated = null_safe_join(lookup, hot_keys, keys).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(
        salted.drop("_salts"), replicated.drop("_salts"), [*keys, "_salt"], how
    ).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    reused: bool = False,
) -> DataFrame:
    """Join ``lookup``, which must have one row per key, using null-safe equality.

    The lookup's size is measured as it is materialized. It is broadcast if it is within :func:`broadcast_limit`, and
    joined with :func:`salted_join` otherwise. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    For inner and semi joins, a Bloom filter drops most unmatched rows before the shuffle.
    If ``reused`` is set, the result of a shuffle join is materialized; a broadcast join is cheaper to recompute.
    """
    observation = Observation()
    lookup = materialize(
        lookup.observe(observation, F.sum(estimate_row_bytes(lookup)).alias("bytes"))
    )
    if (observation.get["bytes"] or 0) <= broadcast_limit(lookup.sparkSession):
        return null_safe_join(df, F.broadcast(lookup), keys, how)
    if how in ("inner", "left_semi"):
        df = build_bloom_filter(lookup, keys, broadcast_limit(lookup.sparkSession))(df)
    joined = salted_join(df, lookup, keys, how)
    return materialize(joined) if reused else joined


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``keys_df``."""
    return lookup_join(df, keys_df.select(*keys).distinct(), keys, "left_semi")


def build_key_prefilter(batch_df: DataFrame, keys: Sequence[str]) -> RowFilter:
    """Build a filter that drops unmatched rows before the shuffle of a join with the materialized ``batch_df``.

    The filter is exact if the keys can be broadcast. Otherwise it is a Bloom filter, which has a few false positives.
    """
    keys_df = batch_df.select(*keys)
    if not fits_broadcast(keys_df):
        return build_bloom_filter(keys_df, keys, broadcast_limit(batch_df.sparkSession))
    return lambda df: null_safe_join(df, F.broadcast(keys_df), keys, "left_semi")


def read_matching(
    table: KeyedTable, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read the rows that pass :func:`build_key_prefilter` for a materialized batch.

    If ``keys`` include all the table's bucket keys, only the batch's buckets are read.
    """
    return table.read(
        build_key_prefilter(batch_df, keys),
        near=batch_df if set(table.bucket_keys) <= set(keys) else None,
    )


def join_on_row_key(
    df: DataFrame, other: DataFrame, row_key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``other`` one-to-one on ``row_key``. The key is unique on both sides, so the join cannot be skewed."""
    return df.join(other, list(row_key), how)
