"""Regression tests for the physical plan properties that make the jobs scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from sessionlift.operators.feature_tables import (
    TARGET_ENCODED_COLUMNS,
    build_session_features,
)
from sessionlift.operators.folds import group_kfold
from sessionlift.operators.joins import lookup_join, build_key_prefilter
from sessionlift.operators.rows import head_rows
from sessionlift.operators.skew import target_slice_count
from sessionlift.plans import encoding
from sessionlift.session import using_settings
from sessionlift.sources.sessions import read_raw_sessions
from sessionlift.storage.tables import KeyedTable
from tests.support import (
    collect_as_dict,
    add_row_numbers,
    get_physical_plan,
    session,
    write_inputs,
)


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


def test_slice_count_scales_with_tasks_and_with_rows_on_large_clusters():
    assert target_slice_count(rows=2**40, tasks=8) == 32
    assert [
        target_slice_count(row_count, tasks=100_000) for row_count in (0, 2**38, 2**40)
    ] == [2**14, 2**16, 2**18]


def test_rate_lookups_share_one_broadcast_and_one_codegen_stage(
    spark, data_dir, fixed_tasks
):
    plan = get_physical_plan(build_session_features(read_raw_sessions(spark, data_dir)))
    stages = re.findall(r"\*\((\d+)\) BroadcastHashJoin", plan)
    assert (len(stages), len(set(stages))) == (len(TARGET_ENCODED_COLUMNS), 1)
    assert len(re.findall(r"\+- BroadcastExchange", plan)) == 1
    assert not re.search(r"\+- Exchange|Python|Cartesian|NestedLoop", plan)


def test_rate_lookups_use_bucketed_join_when_too_large_to_broadcast(
    spark, data_dir, no_broadcast, fixed_tasks
):
    plan = get_physical_plan(build_session_features(read_raw_sessions(spark, data_dir)))
    assert plan.count("SortMergeJoin") == 1 and plan.count("Bucketed: true") == 2
    assert not re.search(r"\bExchange", plan)


def test_lookup_above_broadcast_limit_uses_sort_merge_join(spark, no_broadcast):
    assert "SortMergeJoin" in get_physical_plan(
        lookup_join(spark.range(9), spark.range(9).withColumn("x", F.lit(1)), ["id"])
    )


def test_lookup_is_sized_and_materialized_in_one_job(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "lookup")
    try:
        joined_df = lookup_join(
            spark.range(9), spark.range(9).withColumn("x", F.lit(1)), ["id"]
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("lookup")) <= 1
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)


def test_lookup_join_handles_empty_lookup(spark):
    for empty_df in (spark.range(9).limit(0), spark.range(9).filter("hash(id) = 0")):
        joined_df = lookup_join(spark.range(2), empty_df.groupBy("id").count(), ["id"])
        assert sorted(joined_df.collect()) == [(0, None), (1, None)]


def test_small_batch_filters_layered_table_before_shuffle(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for layer in range(2):
        table.upsert(spark.range(5 * layer, 9).withColumn("layer", F.lit(layer)))
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = table.read(build_key_prefilter(spark.range(4, 6), ["id"]))
        plan_above_base_scan = get_physical_plan(filtered_df).partition("FileScan")[0]
    assert plan_above_base_scan.rindex("LeftSemi") > plan_above_base_scan.rindex(
        "Exchange"
    )
    assert sorted(filtered_df.collect()) == [(4, 0), (5, 1)]


def test_head_rows_prefilters_large_table_before_ranking(spark):
    head_df = head_rows(spark.range(10**6), 100, ["id"])
    assert (
        int(re.search(r"Filter \(id#\w+ <= (\d+)", get_physical_plan(head_df))[1])
        < 20_000
    )
    assert [row.id for row in head_df.collect()] == list(range(100))


def test_salted_join_preserves_column_pruning(spark, data_dir, no_broadcast):
    raw_df = read_raw_sessions(spark, data_dir)
    joined_df = lookup_join(
        raw_df, raw_df.groupBy("full_visitor_id").count(), ["full_visitor_id"]
    )
    assert not re.search(
        "visit_date|totals|hit_log", get_physical_plan(joined_df.select("count"))
    )


def test_reused_folds_are_materialized_only_after_shuffle_join(spark, request):
    df = spark.range(40).selectExpr("id", "nullif(id % 9, 0) AS visitor")
    broadcast_df = group_kfold(df, ["visitor"], 3, only=F.col("id") < 30, reused=True)
    assert "Range (" in get_physical_plan(broadcast_df)
    request.getfixturevalue("no_broadcast")
    shuffled_df = group_kfold(df, ["visitor"], 3, only=F.col("id") < 30, reused=True)
    assert not re.search("Exchange|Join", get_physical_plan(shuffled_df))
    assert collect_as_dict(shuffled_df, "id", "fold") == collect_as_dict(
        broadcast_df, "id", "fold"
    )


def test_out_of_fold_means_join_feature_crosses_without_shuffle(
    spark, tmp_path, no_broadcast, fixed_tasks
):
    session_rows = add_row_numbers(
        session(f"{n:03d}", n, browser=f"browser {n % 2}") for n in range(4)
    )
    fold_rows = add_row_numbers({"fold": n // 2 + 1} for n in range(4))
    data_dir = str(
        write_inputs(
            tmp_path,
            sessions_train=session_rows,
            sessions_test=session_rows,
            session_oof=fold_rows,
        )
    )
    plan = get_physical_plan(encoding.out_of_fold_category_means(spark, data_dir))
    assert plan.count("SortMergeJoin") == 1 and not re.search(r"\bExchange", plan)
