"""Strict parsing of JSON string columns.

Values are returned as *text*: strings unescaped, numbers and booleans as written, and objects and arrays as JSON.
A cell that is not exactly one valid JSON object is *malformed*.

``from_json`` alone is more lenient. It ignores trailing content after the first value and tolerates some syntax
errors, so each cell is wrapped in an envelope that detects both. It also reformats numbers (1.50 becomes 1.5), so the
rare values that may be affected are reparsed from a copy of the cell with its numbers quoted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionlift.functions.text import quoted, string_array_literal

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_SENTINEL_KEY = "__seal__"
_STRING_MAP_TYPE = "map<string,string>"

_REFORMATTED_NUMBER_PATTERN = (
    r'\A(?:-?[0-9]++\.[0-9]++(?:E-?[0-9]++)?|0|"-?Infinity")\z'
)
_STRING_OR_NUMBER_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)'
_BRACKET_PREFIXED_STRING_PATTERN = r'"(?:[{\[]|\\u00[57][bB])'


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _parse_json(cell: Column, kind: str, func: Callable[[Column], Column]) -> Column:
    """Parse the cell as the SQL type ``kind`` and apply ``func`` to the result. Return null if it is malformed."""
    # Wrap the cell in two sentinels. To close or reopen the envelope undetected, it would have to contain its own hash.
    checksum = F.xxhash64(cell).cast("string")
    sentinel = F.lit(f'{{"{_SENTINEL_KEY}":"'), checksum, F.lit('"}')
    envelope = F.concat(
        F.lit('{"items":['),
        *sentinel,
        F.lit(","),
        cell,
        F.lit(","),
        *sentinel,
        F.lit("]}"),
    )

    def apply_if_valid(parsed: Column) -> Column:
        items = parsed["items"]
        is_well_formed = (
            parsed["damaged"].isNull() & (F.size(items) == 3) & items[1].isNotNull()
        )
        return F.when(
            is_well_formed
            & (F.get(items, 0)[_SENTINEL_KEY] == checksum)
            & (F.get(items, 2)[_SENTINEL_KEY] == checksum),
            func(items[1]),
        )

    return _evaluate_once(
        F.from_json(
            envelope, f"items array<{kind}>, damaged string", _STRICT_JSON_OPTIONS
        ),
        apply_if_valid,
    )


def _restore_number_format(cell: Column, key: Column, text: Column) -> Column:
    original_values = F.from_json(
        F.regexp_replace(cell, _STRING_OR_NUMBER_PATTERN, '"$1$2"'), _STRING_MAP_TYPE
    )
    # Digits sort before ":", so this comparison short-circuits the regex for most values.
    return F.when(
        (text < ":") & text.rlike(_REFORMATTED_NUMBER_PATTERN), original_values[key]
    ).otherwise(text)


def json_fields(cell: Column, keys: Sequence[str]) -> Column:
    """Extract the values of the top-level ``keys`` as a string array, or null if the cell is malformed."""
    schema = (
        "struct<"
        + ", ".join(f"{quoted(key)}: string" for key in (*keys, _SENTINEL_KEY))
        + ">"
    )
    key_array = string_array_literal(keys)

    def extract_values(parsed: Column) -> Column:
        return F.zip_with(
            key_array,
            F.array([parsed[key] for key in keys]),
            lambda key, text: _restore_number_format(cell, key, text),
        )

    return _parse_json(cell, schema, extract_values)


def parse_json_entries(cell: Column) -> Column:
    """Return the cell's top-level ``(key, text, opener)`` entries, or null if the cell is malformed.

    ``opener`` is ``{`` for an object and ``[`` for an array, but never for a string that starts with either character.
    """
    needs_masking = cell.contains('"{') | cell.contains('"[') | cell.contains('"\\u00')
    masked = F.from_json(
        F.regexp_replace(cell, _BRACKET_PREFIXED_STRING_PATTERN, '"_'), _STRING_MAP_TYPE
    )

    def build_entry(entry: Column, masked_value: Column) -> Column:
        text = _restore_number_format(cell, entry["key"], entry["value"])
        return F.struct(
            entry["key"].alias("key"),
            text.alias("text"),
            F.substring(masked_value, 1, 1).alias("opener"),
        )

    def build_entries(parsed: Column) -> Column:
        masked_map = F.when(needs_masking, masked).otherwise(parsed)
        return F.zip_with(F.map_entries(parsed), F.map_values(masked_map), build_entry)

    return _parse_json(cell, _STRING_MAP_TYPE, build_entries)


def _has_inner_brace(cell: Column) -> Column:
    return F.substr(cell.cast("binary"), F.lit(2)).cast("string").contains("{")


def json_nested_keys(cell: Column) -> Column:
    """Return the top-level keys whose value is an object or array, or null if the cell cannot contain any."""
    keys = F.filter(
        parse_json_entries(cell), lambda entry: entry["opener"].isin("{", "[")
    )["key"]
    return F.when(cell.contains("[") | _has_inner_brace(cell), keys)


def json_leaves(cell: Column) -> Column:
    """Flatten the cell into the dot-separated ``paths`` and the ``texts`` of all non-object values, at any depth."""

    def build_leaves(paths: Column, texts: Column) -> Column:
        return F.struct(paths.alias("paths"), texts.alias("texts"))

    def extract_flat_leaves(parsed: Column) -> Column:
        texts = F.transform_values(
            parsed, lambda key, text: _restore_number_format(cell, key, text)
        )
        return build_leaves(F.map_keys(parsed), F.map_values(texts))

    def expand_entry(parent: Column) -> Column:
        children = F.transform(
            parse_json_entries(parent["text"]),
            lambda child: child.withField(
                "key", F.concat(parent["key"], F.lit("."), child["key"])
            ),
        )
        return F.when(parent["opener"] == "{", children).otherwise(F.array(parent))

    def flatten_one_level(entries: Column, _: Column) -> Column:
        has_object = F.array_contains(entries["opener"], "{")
        return F.when(
            has_object, F.flatten(F.transform(entries, expand_entry))
        ).otherwise(entries)

    # The number of opening braces is an upper bound on the nesting depth.
    levels = F.array_repeat(
        F.lit(0), F.octet_length(cell) - F.octet_length(F.replace(cell, F.lit("{"))) - 1
    )
    nested_leaves = F.aggregate(
        levels,
        parse_json_entries(cell),
        flatten_one_level,
        lambda acc: build_leaves(acc["key"], acc["text"]),
    )
    return F.when(_has_inner_brace(cell), nested_leaves).otherwise(
        _parse_json(cell, _STRING_MAP_TYPE, extract_flat_leaves)
    )


def get_leaf_values(leaves: Column, paths: Column) -> Column:
    """Look up ``paths`` in the output of :func:`json_leaves`, using the first occurrence of a duplicate path."""
    leaf_paths = leaves["paths"]
    texts = leaves["texts"]
    return F.transform(
        paths,
        lambda path: F.get(texts, F.array_position(leaf_paths, path).cast("int") - 1),
    )
