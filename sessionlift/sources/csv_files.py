"""CSV I/O: UTF-8 with a header, quotes escaped by doubling, and no schema inference, so IDs keep leading zeros.

Writers commit a new version of a :class:`VersionedFolder`. Readers accept a versioned folder or any plain path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sessionlift.schema import FULL_EXPORT_HEADER, ROW_ID, SPLIT, VISITOR
from sessionlift.session import writing
from sessionlift.sources.inputs import SCHEMAS, SchemaError
from sessionlift.sources.records import scan_records
from sessionlift.storage.tables import VersionedFolder

# Maps the submission file's header names to column names.
SUBMISSION_HEADER = {
    "fullVisitorId": VISITOR,
    "PredictedLogRevenue": "predicted_log_revenue",
}

# With the default charToEscapeQuoteEscaping, the parser silently drops NUL characters.
QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_WRITER_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_OPTIONAL_EXPORT_COLUMNS = ("session_id", "hit_log")


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    quote_all: bool = False,
    max_records_per_file: int | None = None,
    compression: str | None = None,
) -> None:
    """Write ``df`` as CSV part files in parallel and commit them, optionally capping the records per file."""
    folder = VersionedFolder(df.sparkSession, path)
    version_id = folder.begin()
    limit_options = (
        {"maxRecordsPerFile": max_records_per_file} if max_records_per_file else {}
    )
    with writing(df, partition_by) as writer:
        writer.options(**_WRITER_OPTIONS, **limit_options, quoteAll=quote_all).csv(
            f"{folder.path}/{version_id}", compression=compression
        )
    folder.commit(version_id, {})


def write_features_csv(df: DataFrame, path: str) -> None:
    """Export a feature table partitioned by split."""
    write_csv(df, path, [SPLIT])


def write_predictions_csv(
    df: DataFrame, key: str, columns: Sequence[str], path: str
) -> None:
    """Export prediction columns along with their key column."""
    write_csv(df.select(key, *columns), path)


def write_submission(df: DataFrame, path: str) -> None:
    """Export final visitor predictions."""
    write_csv(df.select(*SUBMISSION_HEADER.values()).toDF(*SUBMISSION_HEADER), path)


def write_report_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Export a small report as a single file, or as one file per partition if ``partition_by`` is given."""
    write_csv(
        df.repartition(*partition_by) if partition_by else df.repartition(1),
        path,
        partition_by,
    )


def _resolve_current_paths(spark: SparkSession, path: str) -> list[str]:
    folder = VersionedFolder(spark, path)
    return folder.folders() if folder.exists() else [path]


def _scan(reader: DataFrameReader, spark: SparkSession, path: str) -> DataFrame:
    strict_reader = reader.options(
        **QUOTE_ESCAPE_OPTIONS, header=True, enforceSchema=False, mode="FAILFAST"
    )
    return strict_reader.csv(_resolve_current_paths(spark, path))


def scan_csv_as_strings(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read all columns as strings. The read fails if any file's header does not match ``columns``.

    Spark reads each file in a single task unless ``multiline`` is false, which suits :func:`write_csv` part files.
    Use :func:`~sessionlift.sources.records.scan_records` to split large files with multiline fields.
    """
    reader = spark.read.option("multiLine", multiline)
    if columns is not None:
        reader = reader.schema(
            StructType([StructField(name, StringType()) for name in columns])
        )
    return _scan(reader, spark, path)


def scan_predictions_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a prediction file with an explicit schema and validate its header. Empty IDs stay empty, not null."""
    return _scan(
        spark.read.schema(schema).option("multiLine", True), spark, path
    ).fillna("")


def scan_submission(spark: SparkSession, path: str) -> DataFrame:
    """Read a submission file or submission template."""
    submission_df = scan_predictions_csv(
        spark, path, "fullVisitorId string, PredictedLogRevenue double"
    )
    return submission_df.withColumnsRenamed(SUBMISSION_HEADER)


def _parse_bigint(raw_value: Column, field_name: str) -> Column:
    """Parse a string as a bigint. Invalid or out-of-range values raise, as a silent null would corrupt the features."""
    parsed = F.when(raw_value.rlike(r"\A-?[0-9]+\z"), raw_value).try_cast("long")
    error_message = F.format_string(
        f"The {field_name} in line %d of %s is no whole number", "first_line", "file"
    )
    return F.when(
        raw_value.isNotNull(), F.coalesce(parsed, F.raise_error(error_message))
    )


def scan_sessions_csv(
    spark: SparkSession,
    path: str,
    header: Sequence[str] | None = None,
    range_bytes: int | None = None,
) -> DataFrame:
    """Read session exports of any size into a raw session table, with ``row_id`` ordered by file name and position.

    Every file must match ``header`` exactly, which defaults to the full export header. A custom header may omit the
    session ID and hit log, and may include extra columns, which are ignored. Each session also includes its source
    file position from :func:`~sessionlift.sources.records.scan_records`. A malformed record fails the read; use
    :mod:`sessionlift.sources.lines` to quarantine bad records instead.
    """
    header = list(header or FULL_EXPORT_HEADER)
    index_by_column = {
        FULL_EXPORT_HEADER.get(name): index for index, name in enumerate(header)
    }
    columns = []
    for field in StructType.fromDDL(SCHEMAS["sessions_train"])[1:]:
        if (
            field.name not in index_by_column
            and field.name not in _OPTIONAL_EXPORT_COLUMNS
        ):
            raise SchemaError(f"The header has no column for {field.name}")
        raw_value = (
            F.col("fields")[index_by_column[field.name]]
            if field.name in index_by_column
            else F.lit(None).cast("string")
        )
        columns.append(
            (
                raw_value
                if field.dataType == StringType()
                else _parse_bigint(raw_value, field.name)
            ).alias(field.name)
        )
    records_df = scan_records(
        spark, _resolve_current_paths(spark, path), header, columns, range_bytes
    )
    return records_df.withColumnRenamed("row_no", ROW_ID)
