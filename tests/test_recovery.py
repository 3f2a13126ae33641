"""Results are unchanged when executor loss discards cached blocks and shuffle output."""

from __future__ import annotations

from pyspark.sql import functions as F

from sessionlift.models.boosting import cv_score
from sessionlift.models.matrix import FeatureLayout, training_set
from sessionlift.models.settings import TreeSettings
from sessionlift.operators.folds import group_kfold
from sessionlift.operators.windows import add_session_gaps, with_position
from sessionlift.storage.scratch import materialize


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached partitions, as Spark does when executors are lost."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_partitions_are_consistent_across_executor_loss(
    spark, no_broadcast, fixed_tasks
):
    df = materialize(
        spark.range(3000).selectExpr(
            "id", "least(id % 900, 600) AS key", "hash(id) AS time"
        )
    )
    gaps_df = add_session_gaps(group_kfold(df, ["key"]), ["key"], "id", ["time", "id"])
    result = with_position(gaps_df, ["fold", "id"], "position")
    expected = sorted(result.collect())

    actual = []
    for row in result.toLocalIterator():
        actual.append(row)
        if len(actual) % 1000 == 0:
            simulate_executor_loss(spark)
    assert sorted(actual) == expected


def test_subsampled_cv_score_is_reproducible_after_executor_loss(spark):
    columns = {
        "fold": (F.col("id") % 2 + 1).cast("int"),
        "x": F.hash("id"),
        "revenue": F.col("id") % 7,
    }
    settings = TreeSettings(max_rounds=2, tree_depth=2, row_share=0.5)
    with training_set(
        spark.range(500).withColumns(columns),
        FeatureLayout(["x"]),
        "revenue",
        ["id"],
        2,
    ) as data:
        expected_score = cv_score(data, settings)
        simulate_executor_loss(spark)
        assert cv_score(data, settings) == expected_score
