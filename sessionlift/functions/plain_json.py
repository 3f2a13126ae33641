"""Vectorized fast path for parsing typical JSON cells with Arrow string kernels.

A cell is *plain* if it is a valid object with standard exporter whitespace, simple keys, no arrays, at most one level
of nested objects, and no escaped quotes or backslashes. Every quote in it opens or closes a string, so splitting on
quotes yields its strings and the delimiters between them. All other cells fall back to
:func:`~sessionlift.functions.json_cells.json_fields`, which returns identical values for plain cells.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionlift.functions.json_cells import json_fields

# These patterns match bytes, so they also validate that a plain cell is well-formed UTF-8.
_CHARACTER_PATTERN = (
    r"[ !#-\[\]-\x7f]|[\xc2-\xdf][\x80-\xbf]"
    r"|(?:\xe0[\xa0-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]|\xed[\x80-\x9f]|\xf0[\x90-\xbf][\x80-\xbf])[\x80-\xbf]"
    r"|\\[/bfnrt]|\\u(?:[0-9a-cefA-CEF][[:xdigit:]]|[dD][0-7])[[:xdigit:]]{2}"
)
_SCALAR_PATTERN = (
    f'"(?:{_CHARACTER_PATTERN})*"'
    + r"|true|false|null|-?(?:0|[1-9][0-9]{0,17})(?:\.[0-9]{1,18})?"
)
_KEY_PATTERN = r'"[A-Za-z]\w*": ?'
_OBJECT_PATTERN_TEMPLATE = r"\{{(?:{0}(?:{1})(?:, ?{0}(?:{1}))*)?\}}"
_PLAIN_JSON_PATTERN = (
    r"\A"
    + _OBJECT_PATTERN_TEMPLATE.format(
        _KEY_PATTERN,
        f"{_SCALAR_PATTERN}|{_OBJECT_PATTERN_TEMPLATE.format(_KEY_PATTERN, _SCALAR_PATTERN)}",
    )
    + r"\z"
)
# Well below the key and string length limits of Spark's JSON parser.
_MAX_PLAIN_BYTES = 2**13


def batched_json_fields(cell: Column, keys: Sequence[str]) -> Column:
    """Like :func:`~sessionlift.functions.json_cells.json_fields`; faster on plain cells but needs a Python worker."""

    def parse_batch(cells: pa.Array) -> pa.Array:
        encoded = cells.dictionary_encode()
        return extract_plain_json_fields(encoded.dictionary, keys).take(encoded.indices)

    short_cell = F.when(F.octet_length(cell) <= _MAX_PLAIN_BYTES, cell.cast("binary"))
    return F.coalesce(
        F.arrow_udf(parse_batch, "array<string>")(short_cell), json_fields(cell, keys)
    )


def extract_plain_json_fields(cells: pa.Array, keys: Sequence[str]) -> pa.Array:
    """Extract the values of the top-level ``keys`` from each binary cell.

    The result is null if the cell is not plain, or if a requested key is duplicated or holds a nested object.
    """
    plain_indices = _true_indices(pc.match_substring_regex(cells, _PLAIN_JSON_PATTERN))
    split_cells = pc.split_pattern(cells.take(plain_indices).cast(pa.string()), '"')
    tokens = split_cells.flatten()
    token_counts = pc.list_value_length(split_cells).to_numpy()
    # A cell's tokens alternate between delimiters and strings, starting and ending with a delimiter.
    cell_indices = np.arange(len(plain_indices)).repeat(token_counts // 2 + 1)
    delimiter_positions = 2 * np.arange(len(cell_indices)) - cell_indices
    encoded_delimiters = tokens.take(delimiter_positions).dictionary_encode()
    delimiters = encoded_delimiters.dictionary
    delimiter_codes = encoded_delimiters.indices.to_numpy()
    depth_deltas = pc.subtract(
        pc.count_substring(delimiters, "{"), pc.count_substring(delimiters, "}")
    ).to_numpy()[delimiter_codes]
    follows_key = pc.starts_with(delimiters, ":").to_numpy(zero_copy_only=False)[
        delimiter_codes
    ]
    entry_indices = np.flatnonzero(
        follows_key & (depth_deltas.cumsum() - depth_deltas == 1)
    )

    key_indices = (
        pc.index_in(tokens.take(delimiter_positions[entry_indices] - 1), pa.array(keys))
        .fill_null(-1)
        .to_numpy()
    )
    entry_indices = entry_indices[key_indices >= 0]
    key_indices = key_indices[key_indices >= 0]
    unquoted_values = pc.ascii_trim(delimiters, ": ,}").take(
        delimiter_codes[entry_indices]
    )
    string_values = tokens.take(
        np.minimum(delimiter_positions[entry_indices] + 1, len(tokens) - 1)
    )
    values = pc.if_else(
        pc.equal(unquoted_values, ""),
        string_values,
        pc.if_else(pc.equal(unquoted_values, "null"), None, unquoted_values),
    )

    value_indices = np.full((len(plain_indices), len(keys)), -1)
    value_indices[cell_indices[entry_indices], key_indices] = np.arange(
        len(entry_indices)
    )
    is_parsed = (value_indices >= 0).sum(axis=1) == np.bincount(
        cell_indices[entry_indices], minlength=len(plain_indices)
    )
    is_parsed[
        cell_indices[entry_indices[_true_indices(pc.starts_with(unquoted_values, "{"))]]
    ] = False
    value_indices = value_indices.ravel()
    offsets = np.arange(0, len(value_indices) + 1, len(keys), dtype=np.int32)
    fields = pa.ListArray.from_arrays(
        offsets,
        _unescape_strings(values).take(pa.array(value_indices, mask=value_indices < 0)),
    )
    row_indices = np.full(len(cells), -1)
    row_indices[plain_indices[is_parsed]] = np.flatnonzero(is_parsed)
    return fields.take(pa.array(row_indices, mask=row_indices < 0))


def _true_indices(condition: pa.Array) -> np.ndarray:
    return np.flatnonzero(condition.fill_null(False).to_numpy(zero_copy_only=False))


def _unescape_strings(texts: pa.Array) -> pa.Array:
    is_escaped = pc.match_substring(texts, "\\").fill_null(False)
    escaped = texts.filter(is_escaped).to_pylist()
    if not escaped:
        return texts
    return pc.replace_with_mask(
        texts, is_escaped, pa.array(json.loads('["' + '","'.join(escaped) + '"]'))
    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
