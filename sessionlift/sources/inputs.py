"""Read and write a data directory's input tables, stored as ``<name>.parquet``, with schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sessionlift.storage.tables import Table

_SESSION_COLUMNS = (
    "channel_grouping string, visit_date string, device string, full_visitor_id string, geo_network string, "
    "session_id string, totals string, traffic_source string, visit_id bigint, visit_number bigint, "
    "visit_start_time bigint, hit_log string"
)

SCHEMAS = {
    "sessions_train": f"row_id bigint, {_SESSION_COLUMNS}",
    "sessions_test": f"row_id bigint, {_SESSION_COLUMNS}",
    "session_feed": f"delivery_id bigint, received_at timestamp_ntz, {_SESSION_COLUMNS}",
    "session_lines": "line_id bigint, file_name string, line_no bigint, raw_line binary",
    "visitor_template": "full_visitor_id string, predicted_log_revenue double",
    "session_oof": "row_id bigint, fold int, prediction double",
    "session_scores": "row_id bigint, prediction double",
    "visitor_oof": "full_visitor_id string, model_name string, oof_pred double",
    "visitor_scores": "full_visitor_id string, model_name string, predicted_log_revenue double",
    "fold_gains": "model_name string, model_level string, fold int, feature string, gain double",
    "tuning_trials": "trial_id bigint, search_name string, leaves double, tree_depth double, row_share double, "
    "column_share double, level_share double, l1 double, l2 double, split_gain double, child_weight double, "
    "leaf_rows double",
    "trial_curves": "trial_id bigint, fold int, valid_rmse array<double>",
}

# Timezone-aware timestamps are read as UTC wall-clock time.
_INTERCHANGEABLE_TYPES = {"timestamp", "timestamp_ntz"}


class SchemaError(ValueError):
    """Raised when an input column is missing or has the wrong type."""


def check_schema(df: DataFrame, expected_schema: StructType, name: str) -> DataFrame:
    """Select the expected columns from ``df``, or raise a :class:`SchemaError` listing every mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = []
    for field in expected_schema:
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name, "missing")
        if actual != expected and {actual, expected} != _INTERCHANGEABLE_TYPES:
            mismatches.append(f"{field.name} should be {expected} but is {actual}")
    if mismatches:
        raise SchemaError(f"{name}: " + "; ".join(mismatches))
    return df.select(*expected_schema.names)


def write_input(df: DataFrame, data_dir: str, name: str) -> None:
    """Create an input table or commit a new version. Raise rather than overwrite data written by another tool."""
    table = Table(df.sparkSession, f"{data_dir}/{name}.parquet")
    if table.is_foreign():
        raise FileExistsError(f"{table.path} holds files that were not imported")
    table.write(check_schema(df, StructType.fromDDL(SCHEMAS[name]), name))


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from plain Parquet, or from the latest version committed by :func:`write_input`."""
    path = f"{data_dir}/{name}.parquet"
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    if (versioned_table := Table(spark, path)).exists():
        return check_schema(versioned_table.read(), expected_schema, name)
    df = check_schema(spark.read.parquet(path), expected_schema, name)
    has_timezone = any(dtype == "timestamp" for _, dtype in df.dtypes)
    return spark.read.schema(expected_schema).parquet(path) if has_timezone else df


def read_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with enough partitions for expensive per-row work, such as parsing.

    Inputs with too few splits to use the available cores are repartitioned. Large inputs are never shuffled.
    """
    df = read_input(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, df.columns[0])
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
