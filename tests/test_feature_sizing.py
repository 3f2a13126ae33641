"""The number of tasks, not their size, grows with the session count, and the features are unchanged."""

from __future__ import annotations

import numpy as np
import pytest

from sessionlift.operators import drift, feature_tables
from sessionlift.session import (
    shuffle_partitions,
    scaled_shuffle_partitions,
    using_settings,
)
from sessionlift.sources.checkpoints import checkpoint_features, read_purchase_rates
from sessionlift.sources.sessions import read_raw_sessions
from sessionlift.storage.scratch import bucketed, materialize
from tests.support import assert_same_rows


@pytest.fixture
def spread(spark, awkward_dir, monkeypatch):
    """Return a runner that starts a job with one shuffle partition and asserts that it scales up to three."""
    bucketed_dfs = []
    session_count = read_raw_sessions(spark, str(awkward_dir)).count()
    monkeypatch.setattr(feature_tables, "_SESSIONS_PER_TASK", session_count // 3 + 1)
    monkeypatch.setattr(
        feature_tables,
        "bucketed",
        lambda *args: bucketed_dfs.append(bucketed(*args)) or bucketed_dfs[-1],
    )

    def run_job(job):
        with using_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
            result = materialize(job(spark, str(awkward_dir)))
            assert shuffle_partitions(spark) == 1
        assert [len(df.inputFiles()) for df in bucketed_dfs] == [3]
        return result

    return run_job


def test_scoring_matches_checkpoint_without_materializing_train_sessions(
    spark, awkward_dir, tmp_path, monkeypatch
):
    table = checkpoint_features(spark, str(awkward_dir), str(tmp_path))
    bucketed_dfs = []
    monkeypatch.setattr(
        feature_tables,
        "bucketed",
        lambda *args: bucketed_dfs.append(bucketed(*args)) or bucketed_dfs[-1],
    )
    features_df = feature_tables.build_session_features(
        read_raw_sessions(spark, str(awkward_dir)), read_purchase_rates(table)
    )
    expected = table.read().filter("is_test").select(features_df.columns).collect()
    assert_same_rows(features_df.collect(), expected)
    assert [df.count() for df in bucketed_dfs] == [len(expected)]


def test_scaled_shuffle_partitions_are_not_coalesced_by_aqe(spark):
    df = spark.range(3_200_000).selectExpr("xxhash64(id) AS key")
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    ):
        with scaled_shuffle_partitions(df, 400_000):
            partition_sizes = (
                df.distinct()
                .selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count()
                .collect()
            )
    assert max(row["count"] for row in partition_sizes) < 1_000_000


def test_drift_shuffle_partitions_scale_with_value_count(spark, monkeypatch):
    input_df = spark.range(100).selectExpr(
        "id >= 50 AS is_test", "id AS apart", "id % 50 AS alike"
    )
    partition_counts = []
    monkeypatch.setattr(drift, "_VALUES_PER_TASK", 50)
    monkeypatch.setattr(
        drift,
        "materialize",
        lambda df: partition_counts.append(shuffle_partitions(spark))
        or materialize(df),
    )
    with using_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        report = drift.distribution_drift(input_df, ["apart", "alike"])
    assert dict(report.select("feature", "distance").collect()) == {
        "apart": 1,
        "alike": 0,
    }
    assert partition_counts == [4, 1, 3]
