"""JSON cells are parsed losslessly, and anything other than a single complete object is treated as malformed."""

from __future__ import annotations

import json
import re
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from sessionlift.operators import nested
from sessionlift.schema import Field
from tests.support import column, get_physical_plan, parse_json_strict

FIELDS = {"a": Field("cell", "a"), "b": Field("cell", "b")}


def cells(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id long, cell string")


def test_literals_are_extracted_verbatim(spark):
    literals = ["1.50", "1e3", "-0", "1E+400", "12345678901234567890123", "true"]
    texts = [f'{{"b": "2.0 \\" 3.0", "a": {value}}}' for value in literals]
    result = nested.extract_json_keys(cells(spark, texts), FIELDS)
    assert column(result, "a") == literals
    assert set(column(result, "b")) == {'2.0 " 3.0'}


def test_strings_are_unescaped_and_keys_match_exactly(spark):
    texts = [
        '{"\\u0061": "\\u00d6\\n"}',
        '{"A": "x"}',
        '{"a": null}',
        ' {"a":""} \n',
        '{"a": "null"}',
    ]
    assert column(nested.extract_json_keys(cells(spark, texts), FIELDS), "a") == [
        "Ö\n",
        None,
        None,
        "",
        "null",
    ]


def test_malformed_cells_parse_to_null(spark):
    # Synthetic data: cells that are truncated, have trailing content, or are not JSON objects.
    texts = [
        None,
        "",
        "[]",
        "null",
        "3",
        '[{"a":1}]',
        '{"a":1',
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
    ]
    texts += [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]',
        '{"c":"\\q","a":1}',
        '{"c":"\t","a":1}',
    ]
    assert set(column(nested.parse_cells(cells(spark, texts), FIELDS), "cell")) == {
        None
    }


def test_json_like_strings_are_not_marked_as_nested(spark):
    texts = ['{"a": "{\\"x\\": 1}", "b": "x"}', '{"a": "\\u005b]"}', '{"b": []}']
    assert nested.find_nested_fields(
        nested.mark_nested(cells(spark, texts), FIELDS), FIELDS
    ) == ["b"]


def test_flatten_json_creates_unique_column_per_path(spark):
    texts = ['{"a": {"b": 1.0}, "A": {"b": [1]}, "a_b": "{}"}', '{"a": {}}', "x"]
    (flat_df,) = nested.flatten_json(cells(spark, texts), ["cell"], ["id"])
    assert flat_df.columns == ["id", "cell_A_b", "cell_a_b_2", "cell_a_b_3"]
    assert sorted(flat_df.collect()) == [
        (0, "[1]", "1.0", "{}"),
        (1, None, None, None),
        (2, None, None, None),
    ]


def test_flatten_json_handles_thousands_of_paths_without_reparsing(spark):
    texts = [json.dumps({f"k{n}": n for n in range(2500)}), '{"k7": "other"}']
    group_dfs = list(nested.flatten_json(cells(spark, texts), ["cell"], ["id"]))
    plans = [get_physical_plan(df) for df in group_dfs]
    assert not any("from_json" in plan for plan in plans)
    assert all(
        re.search(rf"PartitionFilters: \[.*_group#\w+ = {n}\)", plans[n])
        for n in range(1, 5)
    )
    group_rows = [sorted(df.collect(), key=lambda row: row.id) for df in group_dfs]
    first, second = (
        {k: v for row in rows for k, v in row.asDict().items() if v is not None}
        for rows in zip(*group_rows)
    )
    assert first == {"id": 0} | {f"cell_k{n}": str(n) for n in range(2500)}
    assert second == {"id": 1, "cell_k7": "other"}


def test_column_group_size_does_not_affect_names_or_values(spark):
    df = cells(
        spark,
        [
            '{"a": {"b": 1}, "A": {"b": 2}, "a.b": 3, "a_b": null, "c": 4}',
            '{"a_b": 5}',
            None,
        ],
    )

    def collect_values(group_size):
        groups = nested.flatten_json(df, ["cell"], ["id"], group_size)
        return {
            (row.id, *item)
            for group in groups
            for row in group.collect()
            for item in row.asDict().items()
        }

    assert collect_values(1) == collect_values(500)


def test_json_injection_cannot_escape_parser_envelope(spark):
    # Deliberately malformed: each cell mimics the closing syntax of the JSON envelope that wraps it.
    texts = [
        '{"a":"3"},null]}',
        '{"a":"3"},null],"seal":0}',
        '{"a":"3"},null],"x":[1',
        '1],"items":[{"a":"3"}',
    ]
    assert column(nested.parse_cells(cells(spark, texts), FIELDS), "cell") == [
        None
    ] * len(texts)


def test_mutated_cells_match_strict_json_parser(spark):
    # Synthetic data: every truncation of two valid cells, plus single-character edits at every position.
    valid_texts = [
        '{"a": "x\\"y", "c": [1, {"d": "e"}], "b": -1.50}',
        '{"c":"z","b":{"k":["v",null]},"a":"w"}',
    ]
    texts = [text[:n] for text in valid_texts for n in range(len(text))]
    texts += [
        text[:n] + character + text[n + skip :]
        for text, character, skip in product(
            valid_texts, ["", *'"\\{}[],:0e. \t\0'], (0, 1)
        )
        for n in range(len(text) + 1)
    ]
    df = cells(spark, texts)
    ids_with_paths = set(
        column(
            nested.explode_json_paths(
                nested.materialize_leaves(df, ["cell"]), ["cell"], ["id"]
            ),
            "id",
        )
    )
    for n, (text, fields) in enumerate(
        zip(texts, column(nested.parse_cells(df, FIELDS), "cell"), strict=True)
    ):
        expected = parse_json_strict(text)
        assert (
            (fields is not None) == (n in ids_with_paths) == (expected is not None)
        ), text
        for key, actual in zip(FIELDS, fields or []):
            assert actual == expected.get(key) or isinstance(
                expected[key], dict | list
            ), text


def get_leaf_paths(value, prefix=()):
    if not isinstance(value, dict):
        return {".".join(prefix)}
    return {
        path
        for key, child in value.items()
        for path in get_leaf_paths(child, (*prefix, key))
    }


special_char_text = st.text('ab.{["\\ é', max_size=3)
json_objects = st.dictionaries(
    special_char_text,
    st.recursive(
        st.none() | st.booleans() | st.integers() | special_char_text,
        lambda children: st.lists(children, max_size=2)
        | st.dictionaries(special_char_text, children, max_size=3),
    ),
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(json_objects, min_size=15, max_size=30))
def test_paths_match_recursive_traversal(spark, documents):
    documents = [*documents, json.loads('{"k":' * 40 + "1" + "}" * 40)]
    leaves_df = nested.materialize_leaves(
        cells(spark, map(json.dumps, documents)), ["cell"]
    )
    paths_df = nested.explode_json_paths(leaves_df, ["cell"], ["id"]).select(
        "id", "path"
    )
    assert sorted(paths_df.collect()) == sorted(
        (n, path) for n, doc in enumerate(documents) for path in get_leaf_paths(doc)
    )
