"""Select, clean and cast columns. All of these operators are projections."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from sessionlift.functions.numeric import clamped_log1p
from sessionlift.functions.text import literal, quoted
from sessionlift.schema import FLAT_COLUMNS, PLACEHOLDERS, REVENUE, START_TIME

_ROLE_TYPES = {"numeric": NumericType, "categorical": StringType}


def project_sessions(
    df: DataFrame, id_cols: Sequence[str] = (), columns: Sequence[str] = FLAT_COLUMNS
) -> DataFrame:
    """Select ``id_cols`` and the columns of the flat session table."""
    return df.select(*id_cols, *columns)


def select_features(
    df: DataFrame, excluded: Collection[str], label: str = REVENUE
) -> DataFrame:
    """Select the feature columns by dropping the ``excluded`` metadata columns and the label."""
    return df.drop(*excluded, label)


def select_by_role(
    df: DataFrame, role: str, numeric_prefix: str | None = None
) -> DataFrame:
    """Select the ``numeric`` or ``categorical`` columns, by ``numeric_prefix`` if given and by data type otherwise."""
    if role not in _ROLE_TYPES:
        raise ValueError(f"role must be one of {sorted(_ROLE_TYPES)}, not {role!r}")
    if numeric_prefix is not None:
        return df.select(
            *(
                name
                for name in df.columns
                if name.startswith(numeric_prefix) == (role == "numeric")
            )
        )
    return df.select(
        *(
            field.name
            for field in df.schema
            if isinstance(field.dataType, _ROLE_TYPES[role])
        )
    )


def nullify_placeholders(
    df: DataFrame, columns: Sequence[str], placeholders: Sequence[str] = PLACEHOLDERS
) -> DataFrame:
    """Replace strings that exactly match one of ``placeholders`` with null."""
    # Plain comparisons would generate a method too large for the JVM to compile; SQL lambdas bypass codegen.
    is_not_placeholder = f"text -> NOT array_contains(array({', '.join(map(literal, placeholders))}), text)"
    return df.withColumns(
        {
            name: F.expr(f"get(filter(array({quoted(name)}), {is_not_placeholder}), 0)")
            for name in columns
        }
    )


def fill_missing(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Fill nulls in each named column with its default."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )


def flag_to_int(df: DataFrame, column: str) -> DataFrame:
    """Convert a nullable boolean column to 1 for true and 0 otherwise."""
    return df.withColumn(column, F.when(F.col(column), 1).otherwise(0))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast each named column to its SQL type."""
    return df.withColumns(
        {name: df[name].cast(data_type) for name, data_type in types.items()}
    )


def add_conversion_label(df: DataFrame, revenue_col: str = REVENUE) -> DataFrame:
    """Add ``converted``, which is 1 for any non-null revenue, including 0. Must run before null revenue is filled."""
    return df.withColumn("converted", F.col(revenue_col).isNotNull().cast("int"))


def flag_id_time_mismatch(
    df: DataFrame, id_col: str = "visit_id", time_col: str = START_TIME
) -> DataFrame:
    """Add ``id_mismatch``, true if the visit id and start time, which are normally equal, differ or either is null."""
    return df.withColumn(
        "id_mismatch", F.coalesce(F.col(id_col) != F.col(time_col), F.lit(True))
    )


def sanitize_utf8(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string or binary columns to string, replacing invalid UTF-8 values with null."""
    return df.withColumns(
        {name: F.try_validate_utf8(df[name].cast("string")) for name in columns}
    )


def log_scale(
    df: DataFrame, column: str, name: str | None = None, inverse: bool = False
) -> DataFrame:
    """Apply ``log1p`` to a column, or ``expm1`` if ``inverse``, in place or as ``name``."""
    return df.withColumn(
        name or column, F.expm1(column) if inverse else F.log1p(column)
    )


def finalize_predictions(
    df: DataFrame, prediction_col: str = "prediction"
) -> DataFrame:
    """Add ``predicted_log_revenue``, the linear-scale prediction converted to the log scale, never null or negative."""
    return df.withColumn("predicted_log_revenue", clamped_log1p(F.col(prediction_col)))
