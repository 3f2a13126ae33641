"""Flatten JSON columns (cells) using either declared keys or keys inferred from the data."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlift.functions.json_cells import (
    json_fields,
    json_leaves,
    json_nested_keys,
    get_leaf_values,
)
from sessionlift.functions.plain_json import batched_json_fields
from sessionlift.functions.text import (
    flag,
    literal,
    quoted,
    string_array_literal,
    whole_number,
)
from sessionlift.operators.joins import join_on_row_key, lookup_join
from sessionlift.operators.windows import with_position
from sessionlift.schema import CORE_FIELDS, DECLARED_FIELDS, FLAGS, TOTALS, Field
from sessionlift.storage.scratch import bucketed, materialize

_PATH_KEY = ["cell", "path"]


def _group_keys_by_cell(fields: Mapping[str, Field]) -> dict[str, list[str]]:
    keys_by_cell: dict[str, list[str]] = {}
    for cell, key in fields.values():
        keys_by_cell.setdefault(cell, []).append(key)
    return keys_by_cell


def _expand_parsed_cells(parsed: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    keys_by_cell = _group_keys_by_cell(fields)
    field_exprs = (
        f"get({quoted(cell)}, {keys_by_cell[cell].index(key)}) AS {quoted(name)}"
        for name, (cell, key) in fields.items()
    )
    return parsed.selectExpr("*", *field_exprs).drop(*keys_by_cell)


def parse_cells(
    df: DataFrame, fields: Mapping[str, Field] = CORE_FIELDS, batched: bool = False
) -> DataFrame:
    """Replace each JSON cell with a string array of its field values, or with null if it cannot be parsed.

    ``batched`` parses typical cells in Arrow batches, which is faster and gives identical results.
    """
    parse = batched_json_fields if batched else json_fields
    return df.withColumns(
        {
            cell: parse(F.col(cell), keys)
            for cell, keys in _group_keys_by_cell(fields).items()
        }
    )


def extract_json_keys(
    df: DataFrame, fields: Mapping[str, Field] = DECLARED_FIELDS
) -> DataFrame:
    """Replace JSON cells with one string column per field, parsing each cell once.

    Missing keys, JSON nulls and malformed cells all yield null. A cell is pruned from the scan if none of its
    fields is used downstream.
    """
    return _expand_parsed_cells(parse_cells(df, fields), fields)


def flatten_parsed(
    parsed: DataFrame, fields: Mapping[str, Field] = CORE_FIELDS
) -> DataFrame:
    """Run the rest of :func:`flatten_sessions` on the output of :func:`parse_cells`, for callers that inspect it first."""
    expanded = _expand_parsed_cells(parsed, fields)
    converters = dict.fromkeys(TOTALS, whole_number) | dict.fromkeys(FLAGS, flag)
    return expanded.withColumns(
        {
            name: converters[name](expanded[name])
            for name in fields
            if name in converters
        }
    )


def flatten_sessions(
    df: DataFrame, fields: Mapping[str, Field] = CORE_FIELDS, batched: bool = False
) -> DataFrame:
    """Flatten the JSON cells of raw sessions into columns, casting totals to numbers and flags to Booleans."""
    return flatten_parsed(parse_cells(df, fields, batched), fields)


def mark_nested(
    df: DataFrame, fields: Mapping[str, Field] = DECLARED_FIELDS
) -> DataFrame:
    """Add ``nested_keys``, listing each cell's keys with nested values, since string extraction loses that information."""
    nested_key_cols = (
        json_nested_keys(F.col(cell)).alias(cell)
        for cell in _group_keys_by_cell(fields)
    )
    return df.withColumn("nested_keys", F.struct(*nested_key_cols))


def find_nested_fields(
    marked: DataFrame, fields: Mapping[str, Field] = DECLARED_FIELDS
) -> list[str]:
    """Return the fields that hold an object or array in any row, given the output of :func:`mark_nested`."""
    check_exprs = (
        f"any(array_contains(nested_keys.{quoted(cell)}, {literal(key)}))"
        for cell, key in fields.values()
    )
    return [
        name
        for name, is_nested in zip(fields, marked.selectExpr(*check_exprs).first())
        if is_nested
    ]


def materialize_leaves(df: DataFrame, cells: Sequence[str]) -> DataFrame:
    """Replace each cell with its leaf paths and string values, materialized so that later steps never parse JSON."""
    return materialize(
        df.withColumns({cell: json_leaves(F.col(cell)) for cell in cells})
    )


def explode_json_paths(
    leaves: DataFrame, cells: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode each row of materialized leaves into one row per distinct ``(cell, path)``, keeping ``id_cols``."""
    paths = leaves.select(
        *id_cols, *(F.col(cell)["paths"].alias(cell) for cell in cells)
    )
    unpivoted = paths.unpivot(list(id_cols), list(cells), "cell", "_paths")
    return unpivoted.select(
        *id_cols, "cell", F.explode(F.array_distinct("_paths")).alias("path")
    )


def flatten_json(
    df: DataFrame,
    cells: Sequence[str],
    row_key: Sequence[str],
    columns_per_group: int = 500,
) -> Iterator[DataFrame]:
    """Flatten cells into one string column per leaf path, named ``<cell>_<path>`` with punctuation replaced by ``_``.

    Dynamic keys can produce more paths than fit in one table, so the columns are yielded in groups of
    ``columns_per_group``. The first group also includes the other columns of ``df``, and each later group includes
    ``row_key``. The cells are parsed once, regardless of the number of groups.
    """
    leaves = materialize_leaves(df, cells)
    return flatten_leaves(
        leaves,
        cells,
        row_key,
        materialize(explode_json_paths(leaves, cells).distinct()),
        columns_per_group,
    )


def flatten_leaves(
    leaves: DataFrame,
    cells: Sequence[str],
    row_key: Sequence[str],
    paths: DataFrame,
    columns_per_group: int = 500,
) -> Iterator[DataFrame]:
    """Run the rest of :func:`flatten_json` on already materialized leaves and their distinct ``paths``."""
    first_paths = (
        paths.select(*_PATH_KEY).orderBy(*_PATH_KEY).take(columns_per_group + 1)
    )
    used_names = {name.lower() for name in leaves.columns}
    fields = {
        reserve_unique_name(f"{cell}_{path}", used_names): Field(cell, path)
        for cell, path in first_paths[:columns_per_group]
    }
    value_cols = {
        cell: get_leaf_values(F.col(cell), string_array_literal(keys))
        for cell, keys in _group_keys_by_cell(fields).items()
    }
    yield _expand_parsed_cells(leaves.withColumns(value_cols), fields).drop(*cells)
    if len(first_paths) > columns_per_group:
        yield from _iter_overflow_groups(
            leaves,
            cells,
            row_key,
            _assign_column_slots(paths, columns_per_group),
            used_names,
        )


def _assign_column_slots(paths: DataFrame, columns_per_group: int) -> DataFrame:
    """Assign ``_group``, ``_slot`` and ``_name`` to paths after the first group. Colliding names get a numeric suffix."""
    base_name = F.regexp_replace(F.concat_ws("_", *_PATH_KEY), r"(?U)\W", "_")
    named = paths.select(
        *_PATH_KEY, base_name.alias("_stem"), F.lower(base_name).alias("_folded")
    )
    indexed = materialize(with_position(named, _PATH_KEY, "_place"))
    slots = with_position(indexed, ["_place"], "_copy", keys=["_folded"]).selectExpr(
        *_PATH_KEY,
        f"_place DIV {columns_per_group} AS _group",
        f"int(_place % {columns_per_group}) AS _slot",
        "concat_ws('_', _stem, string(nullif(_copy, 0) + 1)) AS _name",
    )
    return materialize(slots.filter("_group > 0"))


def _iter_overflow_groups(
    leaves: DataFrame,
    cells: Sequence[str],
    row_key: Sequence[str],
    slots: DataFrame,
    used_names: set[str],
) -> Iterator[DataFrame]:
    """Yield the column groups after the first.

    The leaves are materialized again in long format, partitioned by group, so each group reads only its own partition.
    """
    by_cell = leaves.unpivot(list(row_key), list(cells), "cell", "_leaves")
    pairs = F.expr(
        "zip_with(_leaves.paths, _leaves.texts, (path, text) -> named_struct('path', path, '_text', text))"
    )
    exploded = by_cell.select(
        *row_key, "cell", F.posexplode(pairs).alias("_order", "_leaf")
    ).select("*", "_leaf.*")
    with_slots = lookup_join(exploded, slots.drop("_name"), _PATH_KEY, "inner")
    with_slots = with_slots.select(*row_key, "_slot", "_order", "_text", "_group").hint(
        "rebalance", "_group"
    )
    partitioned = materialize(with_slots, partition_by=["_group"])
    row_keys_df = bucketed(leaves.select(*row_key), row_key)
    sorted_leaves = F.sort_array(
        F.collect_list(F.struct("_order", "_slot", "_text"))
    ).alias("_found")

    for group in range(1, slots.agg(F.max("_group")).first()[0] + 1):
        in_group, reserved_names = F.col("_group") == group, set(used_names)
        by_row = (
            partitioned.filter(in_group)
            .groupBy(*row_key)
            .agg(sorted_leaves)
            .select(*row_key, "_found._slot", "_found._text")
        )
        column_exprs = [
            f"get(_text, int(array_position(_slot, {slot})) - 1) AS {quoted(reserve_unique_name(name, reserved_names))}"
            for slot, name in sorted(
                slots.filter(in_group).select("_slot", "_name").collect()
            )
        ]
        yield join_on_row_key(row_keys_df, by_row, row_key, "left").selectExpr(
            *map(quoted, row_key), *column_exprs
        )


def reserve_unique_name(wanted: str, used_names: set[str]) -> str:
    """Sanitize ``wanted`` into a unique column name and record it in ``used_names``.

    A name that collides with an existing one, ignoring case and differences in punctuation, gets a numeric suffix.
    """
    name = base_name = re.sub(r"\W", "_", wanted)
    suffix = 1
    while name.lower() in used_names:
        suffix += 1
        name = f"{base_name}_{suffix}"
    used_names.add(name.lower())
    return name
