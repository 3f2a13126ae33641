"""Skew-safe windows and joins match the standard operators while distributing hot keys across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sessionlift.operators import feature_tables, joins, windows
from sessionlift.operators.aggregates import visitor_rollup
from sessionlift.operators.skew import find_hot_keys
from sessionlift.storage.scratch import materialize
from tests.support import assert_same_rows, column, get_physical_plan

NUM_ROWS = 12_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where one key has half the rows, all with the same time, and the null key has a sixth."""
    return materialize(
        spark.range(NUM_ROWS).selectExpr(
            "id",
            "CASE WHEN id % 2 = 0 THEN 'kiosk' WHEN id % 3 > 0 THEN string(hash(id) % 500) END AS key",
            "IF(id % 2 = 0, 0, hash(id, 1) % 20) AS time",
            "nullif(hash(id, 2) % 3, 0) AS value",
        )
    )


def get_largest_task_share(df):
    partition_ids = [row[0] for row in df.select(F.spark_partition_id(), "*").collect()]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_skew_safe_window_matches_standard_window(skewed):
    ordered_window = Window.partitionBy("key").orderBy("time", "id")
    key_window = Window.partitionBy("key")
    expected = skewed.select(
        "*",
        F.row_number().over(ordered_window) - 1,
        F.lag("value").over(ordered_window),
        F.lead("value").over(ordered_window),
        F.max("value").over(key_window),
        F.avg("value").over(key_window),
    )
    skew_safe_window = windows.SkewSafeWindow(skewed, ["key"], ["time", "id"])
    actual = skew_safe_window.with_columns(
        n=skew_safe_window.position(),
        lag=skew_safe_window.lag("value"),
        lead=skew_safe_window.lead("value"),
        max=skew_safe_window.max("value"),
        mean=skew_safe_window.mean("value"),
    )
    assert_same_rows(actual.collect(), expected.collect())


def test_window_distributes_hot_key_across_tasks(skewed, fixed_tasks):
    assert (
        get_largest_task_share(
            windows.add_session_gaps(skewed, ["key"], "time", ["time", "id"])
        )
        < 0.25
    )


def test_global_row_numbers_are_contiguous(skewed, fixed_tasks):
    numbered_df = windows.with_position(skewed, ["key", "id"], "n")
    assert column(numbered_df, "n", ["key", "id"]) == list(range(NUM_ROWS))
    assert get_largest_task_share(numbered_df) < 0.25


def test_session_gaps_round_down(spark):
    df = spark.createDataFrame(
        [(0, "v", 0), (1, "v", 5400), (2, "v", 5400)], "id long, key string, t long"
    )
    assert column(
        windows.add_previous_session_gap(df, ["key"], "t", ["t", "id"]), "prev_gap"
    ) == [None, 1, 0]
    assert column(
        windows.add_session_gaps(df, ["key"], "t", ["t", "id"], fill=-9), "next_gap"
    ) == [-2, 0, -9]


def test_window_aggregates_ignore_nulls(spark):
    rows = [(0, "v", 1), (1, "v", None), (2, "v", 4), (3, "w", None)]
    df = spark.createDataFrame(rows, "id long, key string, x long")
    window = windows.SkewSafeWindow(df, ["key"], ["id"])
    stats_df = window.with_columns(mean_x=window.mean("x"), max_x=window.max("x"))
    assert column(stats_df, "mean_x") == [2.5, 2.5, 2.5, None]
    assert column(stats_df, "max_x") == [4, 4, 4, None]


def test_finds_hot_keys(skewed):
    assert {row.key for row in find_hot_keys(skewed, ["key"]).collect()} == {
        "kiosk",
        None,
    }


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, no_broadcast, how):
    lookup_df = skewed.groupBy("key").count().filter("count != 4")
    expected = joins.null_safe_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(
        joins.lookup_join(skewed, lookup_df, ["key"], how).collect(), expected.collect()
    )


def test_join_distributes_hot_key_across_tasks(skewed, no_broadcast, fixed_tasks):
    assert (
        get_largest_task_share(
            joins.lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        )
        < 0.25
    )


def test_filter_by_duplicate_keys_does_not_duplicate_rows(skewed):
    assert (
        joins.filter_by_keys(skewed, skewed.filter("key = 'kiosk'"), ["key"]).count()
        == NUM_ROWS // 2
    )


def test_non_hot_visitors_are_repartitioned_into_bounded_tasks_before_aggregation(
    skewed, monkeypatch
):
    monkeypatch.setattr(
        feature_tables, "_ROLLED_UP_CELLS_PER_TASK", 2 * NUM_ROWS // 150
    )
    sessions_df = skewed.selectExpr(
        "key",
        "double(value) AS value",
        "id / 4 AS prediction",
        "id AS transaction_revenue",
    )
    visitors_df = feature_tables.build_visitor_features(sessions_df, ["value"], ["key"])
    non_hot_plan = get_physical_plan(visitors_df).partition("LeftAnti")[0]
    assert non_hot_plan.count("Exchange") == 1 and non_hot_plan.index(
        "partial_sum"
    ) < non_hot_plan.index(", 150), REPARTITION")
    assert_same_rows(
        visitors_df.collect(),
        visitor_rollup(sessions_df, ["key"], ["value", "prediction"]).collect(),
    )
