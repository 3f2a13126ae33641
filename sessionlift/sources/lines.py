"""Validate raw session CSV lines so that malformed records are quarantined instead of failing the load."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlift.functions.text import is_plain_digits, whole_number
from sessionlift.operators.columns import project_sessions, sanitize_utf8
from sessionlift.operators.nested import flatten_parsed, parse_cells
from sessionlift.schema import JSON_COLUMNS, DAY, EXPORT_HEADER, START_TIME, VISITOR
from sessionlift.sources.csv_files import QUOTE_ESCAPE_OPTIONS

_NUMERIC_COLUMNS = ("visit_id", "visit_number", START_TIME)
_RECORD_SCHEMA = ", ".join(f"{name} string" for name in EXPORT_HEADER.values())

# Spark's CSV parser silently repairs stray and unclosed quotes, so validate the record format first (RFC 4180).
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(EXPORT_HEADER) - 1}}}\z"
)


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse non-header lines into flattened session columns, adding a rejection ``reason`` (null if valid).

    The reason is the first failed check among ``encoding``, ``shape``, ``key``, ``number`` and ``json``. Cache the
    result before splitting it into accepted and rejected rows, or each branch will parse every line again.
    """
    decoded_df = sanitize_utf8(
        lines_df.filter(F.col("line_no") != 1).withColumn("_text", F.col("raw_line")),
        ["_text"],
    )
    record = F.from_csv(
        F.when(F.col("_text").rlike(_RECORD_PATTERN), F.col("_text")),
        _RECORD_SCHEMA,
        QUOTE_ESCAPE_OPTIONS,
    )
    parsed_df = parse_cells(
        decoded_df.withColumn("_record", record).select("*", "_record.*")
    )

    invalid_number_conditions = [
        F.col(START_TIME).isNull(),
        *(~is_plain_digits(F.col(name)) for name in _NUMERIC_COLUMNS),
    ]
    reason = (
        F.when(F.col("_text").isNull(), "encoding")
        .when(F.col("_record").isNull(), "shape")
        .when(F.col(VISITOR).isNull() | F.col(DAY).isNull(), "key")
        .when(reduce(operator.or_, invalid_number_conditions), "number")
        .when(
            reduce(operator.or_, (F.col(name).isNull() for name in JSON_COLUMNS)),
            "json",
        )
    )
    validated_df = parsed_df.withColumns(
        {
            "reason": reason,
            **{name: whole_number(F.col(name)) for name in _NUMERIC_COLUMNS},
        }
    )
    flat_df = project_sessions(
        flatten_parsed(validated_df),
        ["line_id", "file_name", "line_no", "reason", "raw_line"],
    )
    return flat_df.withColumn(
        "raw_line", F.when(F.col("reason").isNotNull(), F.col("raw_line"))
    )


def accepted_sessions(validated_df: DataFrame) -> DataFrame:
    """Return the flattened sessions that passed validation."""
    return project_sessions(
        validated_df.filter(F.col("reason").isNull()), ["line_id", "file_name"]
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their rejection reason and original bytes."""
    return validated_df.filter(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "reason", "raw_line"
    )
