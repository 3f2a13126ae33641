"""Tests for row-wise transformations and row filters, using hand-computed expected values."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from sessionlift.operators import columns, derive, rows
from tests.support import column


def values(spark, kind, *items):
    return spark.createDataFrame(list(enumerate(items)), f"id long, x {kind}")


def test_nullify_placeholders_requires_exact_match(spark):
    df = values(
        spark, "string", "(not set)", "x (not set)", "(Not Set)", "(direct)", ""
    )
    assert column(columns.nullify_placeholders(df, ["x"]), "x") == [
        None,
        "x (not set)",
        "(Not Set)",
        "(direct)",
        "",
    ]


def test_zero_revenue_counts_as_conversion(spark):
    assert column(
        columns.add_conversion_label(values(spark, "long", None, 0, 5), "x"),
        "converted",
    ) == [0, 1, 1]


def test_flag_to_int_fill_missing_and_cast_columns(spark):
    assert column(
        columns.flag_to_int(values(spark, "boolean", True, False, None), "x"), "x"
    ) == [1, 0, 0]
    filled_df = columns.cast_columns(
        columns.fill_missing(values(spark, "long", None, 2), {"x": 0}), {"x": "float"}
    )
    assert filled_df.dtypes[1] == ("x", "float")
    assert column(filled_df, "x") == [0, 2]


def test_selects_columns_by_role(spark):
    df = spark.createDataFrame(
        [], "id long, total_hits string, browser string, revenue double"
    )
    assert columns.select_by_role(df, "numeric").columns == ["id", "revenue"]
    assert columns.select_by_role(df, "categorical").columns == [
        "total_hits",
        "browser",
    ]
    assert columns.select_by_role(df, "numeric", numeric_prefix="total").columns == [
        "total_hits"
    ]
    assert columns.select_features(df, ["id", "absent"], "revenue").columns == [
        "total_hits",
        "browser",
    ]
    with pytest.raises(ValueError, match="role must be"):
        columns.select_by_role(df, "label")


def test_final_predictions_are_never_negative_or_missing(spark):
    predictions_df = columns.finalize_predictions(
        values(spark, "double", -2.0, -0.5, None, math.nan, 9.0), "x"
    )
    assert column(predictions_df, "predicted_log_revenue") == pytest.approx(
        [0, 0, 0, 0, math.log(10)]
    )


def test_log_scale_round_trip(spark):
    scaled_df = columns.log_scale(values(spark, "double", 0.0, 1e9), "x")
    assert column(
        columns.log_scale(scaled_df, "x", inverse=True), "x"
    ) == pytest.approx([0, 1e9])


def test_calendar_parts_use_utc_and_iso_weeks(spark):
    calendar_df = derive.add_calendar_parts(
        derive.epoch_to_timestamp(values(spark, "long", 1_483_228_800, -1), "x")
    )
    assert calendar_df.orderBy("id").drop("id", "x").collect() == [
        (datetime(2017, 1, 1), 0, 1, 6, 1, 52),
        (datetime(1969, 12, 31, 23, 59, 59), 23, 31, 2, 12, 1),
    ]


def test_feature_crosses_propagate_nulls_except_for_ad_content(spark):
    schema = "id long, ad_content string, medium string, source string, country string"
    df = spark.createDataFrame(
        [(0, None, None, "google", "JP"), (1, "x", "", "google", None)], schema
    )
    crosses_df = derive.add_triple_crosses(df)
    assert column(crosses_df, "ad_content_x_source_x_country") == [
        "nan_google_JP",
        None,
    ]
    assert column(crosses_df, "medium_x_source_x_country") == [None, None]
    assert column(
        derive.add_grid_crosses(df, ["medium", "country"], ["source"]),
        "medium_x_source",
    ) == [None, "_google"]


@pytest.mark.parametrize(
    ("operator", "families"),
    [
        (
            derive.bucket_browser,
            {
                "Chrome": "chrome",
                "Opera Mini": "mobile browser",
                "Lynx": "others",
                None: "others",
            },
        ),
        (
            derive.bucket_ad_content,
            {"Google Ad": "google", "Display Ad": "ad", "Swag": "others", None: "nan"},
        ),
        (
            derive.bucket_source,
            {
                "finance.yahoo.com": "finance.yahoo.com",
                "blogspot.com": "t.co",
                "taco": "others",
            },
        ),
    ],
)
def test_category_bucketing_uses_first_matching_rule(spark, operator, families):
    assert column(operator(values(spark, "string", *families), "x"), "x") == list(
        families.values()
    )


@pytest.mark.parametrize(
    ("revenues", "kept"),
    [
        ([None, 10, 10, 10, 10, 60], [0, 10, 10, 10, 10]),
        ([0] + [10**15 - 1] * 23, [0]),
        ([None, 0], [0, 0]),
    ],
)
def test_outliers_at_threshold_are_removed(spark, revenues, kept):
    assert (
        column(rows.filter_outliers(values(spark, "long", *revenues), "x"), "x") == kept
    )


def test_outlier_threshold_supports_fractional_values(spark):
    assert rows.outlier_threshold(
        values(spark, "double", 0.5, 1.5, -3.0), "x"
    ) == pytest.approx(2.0)


def test_union_keeps_duplicates_and_fills_missing_columns_with_null(spark):
    combined_df = rows.union_train_test(values(spark, "long", 7, 7), spark.range(1))
    train_df, test_df = rows.split_train_test(combined_df)
    assert (column(train_df, "x"), column(test_df, "x")) == ([7, 7], [None])
    assert rows.distinct_keys(combined_df, ["x"]).collect() == [(None,), (7,)]


def test_head_and_latest_rows(spark):
    df = values(spark, "string", "b", "a", "b", None)
    assert column(rows.head_rows(df, 2, ["id"]), "x") == ["b", "a"]
    assert column(rows.latest_rows(df, ["x"], ["id"]), "id") == [1, 2, 3]
