"""Tests for categorical encoders against hand-computed results, covering broadcast and shuffle joins."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from sessionlift.operators import encoders
from sessionlift.operators.dictionary import CategoryDictionary, unpivot_categories
from sessionlift.operators.joins import BROADCAST_BYTES_CONF
from sessionlift.session import using_settings
from sessionlift.storage.scratch import materialize
from tests.support import column, get_physical_plan


def categories(spark, *values):
    return spark.createDataFrame(list(enumerate(values)), "id long, x string")


def test_target_encoding_is_fitted_on_training_rows_only(spark):
    train = [("a", 1), ("a", 0), ("", 0), (None, 1)]
    test = [("a", 1), ("", 1), (None, 0), ("z", 1)]
    df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(train + test)], "id long, x string, y int"
    )
    encoded_df = encoders.target_encode(
        df, ["x"], "y", fit_on=F.col("id") < 4, row_key=["id"]
    )
    assert column(encoded_df, "te_x") == [0.5, 0.5, 0, 1, 0.5, 0, 1, None]


def test_low_cardinality_features_are_broadcast_and_high_cardinality_shuffled(spark):
    df = spark.range(300).selectExpr(
        "id", "id % 2 AS few", "IF(id < 100, NULL, id) AS many", "int(id % 4 = 0) AS y"
    )
    with using_settings(spark, {BROADCAST_BYTES_CONF: "1000"}):
        encoded_df = encoders.target_encode(
            df, ["many", "few"], "y", fit_on=F.lit(True), row_key=["id"]
        )
    assert encoded_df.columns == [*df.columns, "te_many", "te_few"]
    assert column(encoded_df, "te_few") == [0.5, 0] * 150
    assert column(encoded_df, "te_many") == [0.25] * 100 + [1, 0, 0, 0] * 50


def test_codes_are_assigned_in_first_seen_order(spark):
    train_df = categories(spark, "b", "a", None, "b")
    dictionary_df = materialize(
        encoders.build_first_seen_dictionary(train_df, ["x"], ["id"])
    )
    assert column(
        encoders.apply_codes(train_df, dictionary_df, ["x"], ["id"]), "code_x"
    ) == [0, 1, -1, 0]
    encoded_df = encoders.apply_codes(
        categories(spark, "a", "z", None), dictionary_df, ["x"], ["id"]
    )
    assert column(encoded_df, "code_x") == [1, -1, -1]


def test_label_encoding_sorts_by_code_point_and_treats_null_as_nan(spark):
    df = categories(spark, "b", "a", None, "nan", "\U0001f600", "～", "Z")
    assert column(encoders.label_encode(df, ["x"], ["id"]), "code_x") == [
        2,
        1,
        3,
        3,
        5,
        4,
        0,
    ]


def test_one_hot_encoding_keeps_all_levels(spark):
    df = categories(spark, "a", "A", None, "nan")
    encoded_df = encoders.one_hot_positions(
        df, encoders.build_one_hot_layout(df, ["x"]), ["x"], ["id"]
    )
    assert column(encoded_df, "ones") == [[1], [0], [3], [2]]


def test_one_hot_encoding_without_null_category(spark):
    df = categories(spark, "a", None)
    layout = encoders.build_one_hot_layout(df, ["x"], null_category=False)
    assert column(encoders.one_hot_positions(df, layout, ["x"], ["id"]), "ones") == [
        [0],
        [],
    ]


@pytest.mark.parametrize(
    "value", ["hash(feature, category)", "array(double(hash(feature, category)), 1D)"]
)
@pytest.mark.parametrize("limit", ["10000", "40000"])
def test_large_broadcast_uses_single_lookup_instead_of_join_per_feature(
    spark, value, limit
):
    feature_exprs = [
        "id % 2 = 0",
        "nullif(repeat('é', int(id % 4)), 'é')",
        "id",
        *(f"id % {n}" for n in range(20, 29)),
    ]
    df = spark.range(90).selectExpr(
        "id", *(f"{expr} AS x{n}" for n, expr in enumerate(feature_exprs))
    )
    features = df.columns[1:]
    entries_df = (
        unpivot_categories(df.filter("id < 60"), features)
        .distinct()
        .selectExpr("*", f"{value} AS value")
    )
    dictionary = CategoryDictionary(materialize(entries_df), "value")
    joined_df = dictionary.apply(df, features, "found_", ["id"])
    with using_settings(spark, {BROADCAST_BYTES_CONF: limit}):
        lookup_result_df = dictionary.apply(df, features, "found_", ["id"])
    assert get_physical_plan(joined_df).count("BroadcastHashJoin") == len(features)
    assert get_physical_plan(lookup_result_df).count("BroadcastHashJoin") <= 1
    assert lookup_result_df.dtypes == joined_df.dtypes
    assert sorted(lookup_result_df.collect()) == sorted(joined_df.collect())


def test_batch_lookup_hash_table_is_bounded_by_batch_size(spark, monkeypatch):
    entries_df = spark.range(500).selectExpr(
        "'x' AS feature", "string(nullif(id, 7)) AS category", "id AS value"
    )
    lookup = (
        CategoryDictionary(entries_df, "value")
        .batch_search(categories(spark, "3"), ["x"], ["id"])
        .find
    )
    value_set_sizes = []
    original_index_in = pc.index_in
    monkeypatch.setattr(
        pc,
        "index_in",
        lambda values, value_set: value_set_sizes.append(len(value_set))
        or original_index_in(values, value_set),
    )
    assert lookup(pa.array(["499", None, "7", "3", "499", ""]))[0].to_pylist() == [
        499,
        7,
        None,
        3,
        499,
        None,
    ]
    assert value_set_sizes == [3]


def test_first_seen_dictionary_sorts_in_bounded_partitions(spark, monkeypatch):
    df = spark.range(600, numPartitions=1).selectExpr(
        "id", "-id AS time", "id % 3 AS x", "nullif(id % 2, 0) AS y"
    )
    plans = []
    monkeypatch.setattr(encoders, "_SORTED_VALUES_PER_TASK", 100)
    monkeypatch.setattr(
        encoders,
        "materialize",
        lambda first_seen_df: plans.append(get_physical_plan(first_seen_df))
        or materialize(first_seen_df),
    )
    dictionary_df = encoders.build_first_seen_dictionary(df, ["x", "y"], ["time", "id"])
    assert sorted(dictionary_df.collect()) == [
        ("x", "0", 2, 597),
        ("x", "1", 1, 598),
        ("x", "2", 0, 599),
        ("y", "1", 0, 599),
    ]
    assert ", 12), REPARTITION_BY_NUM" in plans[0].rpartition("Sort [")[2]
