"""Test helpers for comparing results and building small input datasets."""

from __future__ import annotations

import contextlib
import io
import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from sessionlift.plans.sql import expected_sql
from sessionlift.schema import JSON_COLUMNS, DECLARED_FIELDS
from sessionlift.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "array<double>": pa.list_(pa.float64()),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def column(df: DataFrame, name: str, order_by: str | Sequence[str] = "id") -> list[Any]:
    """Collect a column's values into a list, sorted by ``order_by``."""
    return [row[0] for row in df.orderBy(order_by).select(name).collect()]


def collect_as_dict(df: DataFrame, key_col: str, *value_cols: str) -> dict[Any, Any]:
    """Collect a dict that maps ``key_col`` to a single value column, or to a tuple of several."""
    return {
        row[0]: row[1] if len(value_cols) == 1 else row[1:]
        for row in df.select(key_col, *value_cols).collect()
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def _values_equal(left: Any, right: Any) -> bool:
    if (
        left is not None
        and right is not None
        and (isinstance(left, float) or isinstance(right, float))
    ):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: Iterable[Sequence[Any]], expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding error."""

    def sort_rows(rows: Iterable[Sequence[Any]]) -> list[Sequence[Any]]:
        return sorted(rows, key=lambda row: [(value is None, value) for value in row])

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        mismatches = [
            (n, a, b)
            for n, (a, b) in enumerate(zip(actual_row, expected_row, strict=True))
            if not _values_equal(a, b)
        ]
        assert (
            not mismatches
        ), f"(column, got, wanted) {mismatches[:4]} in the row {tuple(actual_row[:3])}"


def create_duckdb_connection(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with a view over each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def run_reference_sql(job: str, data_dir: Path) -> pd.DataFrame:
    """Run a job's reference SQL in DuckDB and return the result."""
    cursor = create_duckdb_connection(data_dir).execute(expected_sql(job))
    column_names = [description[0] for description in cursor.description]
    return pd.DataFrame(cursor.fetchall(), columns=column_names)


def assert_matches_sql(result_df: DataFrame, job: str, data_dir: Path) -> None:
    """Assert that a job's output matches its reference SQL, ignoring whitespace differences in nested JSON."""
    cursor = create_duckdb_connection(data_dir).execute(expected_sql(job))
    column_names = [description[0] for description in cursor.description]
    assert sorted(result_df.columns) == sorted(column_names)

    def normalize_rows(rows: Iterable[Sequence[Any]]) -> list[list[Any]]:
        return [
            [
                _normalize_json_whitespace(v) if name == "adwords_click_info" else v
                for name, v in zip(column_names, row)
            ]
            for row in rows
        ]

    assert_same_rows(
        normalize_rows(result_df.select(column_names).collect()),
        normalize_rows(cursor.fetchall()),
    )


def _normalize_json_whitespace(text: str | None) -> str | None:
    return json.dumps(json.loads(text)) if text and text[0] in "{[" else text


def walk_trees(
    nodes: pd.DataFrame, rows: pd.DataFrame
) -> Iterator[tuple[Any, Any, np.ndarray]]:
    """Traverse each exported tree breadth-first, yielding each node, its parent and a mask of the rows that reach it."""
    for _, tree in nodes.groupby(["fold", "tree"]):
        pending = {1: (None, np.ones(len(rows), bool))}
        for node in tree.sort_values("node").itertuples():
            parent, row_mask = pending.pop(node.node)
            yield node, parent, row_mask
            if not pd.isna(node.feature):
                values = rows[node.feature].to_numpy(float)
                left_mask = np.where(
                    np.isnan(values), node.missing_left, values <= node.threshold
                )
                pending |= {
                    2 * node.node: (node, row_mask & left_mask),
                    2 * node.node + 1: (node, row_mask & ~left_mask),
                }
        assert not pending


def parse_json_strict(text: str) -> dict[str, Any] | None:
    """Parse a JSON object with the standard library, keeping numbers as strings. Return None for invalid input."""
    try:
        value = json.loads(text, parse_int=str, parse_float=str, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def session(visitor: str, start: int, **values: Any) -> dict[str, Any]:
    """Build a raw session row, serializing any declared fields in ``values`` into their JSON columns."""
    json_fields = {json_col: {} for json_col in JSON_COLUMNS}
    for name in values.keys() & DECLARED_FIELDS.keys():
        json_fields[DECLARED_FIELDS[name].cell][DECLARED_FIELDS[name].key] = values.pop(
            name
        )
    scalars = {
        "full_visitor_id": visitor,
        "visit_start_time": start,
        "visit_id": start,
        "visit_date": "20230101",
    }
    return (
        scalars
        | {
            json_col: json.dumps(fields, sort_keys=True)
            for json_col, fields in json_fields.items()
        }
        | values
    )


def add_row_numbers(
    rows: Iterable[Mapping[str, Any]], name: str = "row_id"
) -> list[dict[str, Any]]:
    """Add each row's zero-based index as column ``name``, preserving any existing value."""
    return [{name: index, **row} for index, row in enumerate(rows)]


def write_rows(path: Path, table: str, rows: Sequence[Mapping[str, Any]]) -> None:
    """Write rows to a Parquet file using an input table's schema. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, SCHEMAS[table].split(", "))
        ]
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_inputs(data_dir: Path, **tables: Sequence[Mapping[str, Any]]) -> Path:
    """Write all input tables to ``data_dir`` and return it. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return data_dir
