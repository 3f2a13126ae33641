"""Helpers for corpus operators: reading tables, deriving document keys and restoring the input columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlift.storage.files import stored_bytes

DOCUMENT_KEY_COLUMNS = ["place", "variant"]
NULL_ID_SORT_KEY = 2**63 - 1

_MIN_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning it if it is too small to produce one input split per core."""
    path = f"{data_dir}/{name}.parquet"
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    is_small = stored_bytes(spark, path) < num_cores * _MIN_SPLIT_BYTES
    return df.repartition(num_cores, df[0]) if is_small else df


def _working_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name in ("doc_id", "text") else f"other_{index}"
        for index, name in enumerate(docs.columns)
    ]


def to_working_df(docs: DataFrame) -> DataFrame:
    """Rename all columns except ``doc_id`` and ``text`` to avoid collisions with intermediate columns."""
    return docs.toDF(*_working_column_names(docs))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Apply :func:`to_working_df` and add the non-null :data:`DOCUMENT_KEY_COLUMNS` that identify and order documents."""
    id_sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SORT_KEY))
    return to_working_df(docs).withColumns(
        {"place": id_sort_key, "variant": F.xxhash64("text")}
    )


def select_with_results(
    docs: DataFrame, working_df: DataFrame, results: Mapping[str, Column]
) -> DataFrame:
    """Select the columns of ``docs`` still in ``working_df`` under their original names, followed by ``results``."""
    available_columns = set(working_df.columns)
    passthrough_columns = [
        F.col(alias).alias(name)
        for alias, name in zip(_working_column_names(docs), docs.columns)
        if alias in available_columns and name.lower() not in results
    ]
    return working_df.select(
        *passthrough_columns, *(column.alias(name) for name, column in results.items())
    )


def select_with_struct_fields(
    docs: DataFrame, working_df: DataFrame, result: Column
) -> DataFrame:
    """Like :func:`select_with_results`, but expand the fields of the struct ``result`` into the result columns."""
    working_df = working_df.withColumn("result", result)
    return select_with_results(
        docs,
        working_df,
        {
            name: F.col("result")[name]
            for name in working_df.schema["result"].dataType.names
        },
    )


def utf8_bytes(name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary").alias(name)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of ``text`` in bytes. Operators use it to choose how many groups to split work into."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
