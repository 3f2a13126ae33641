"""Tests for daily and visitor aggregates, error metrics and blending against hand-computed or brute-force results."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionlift.functions.numeric import stable_sum
from sessionlift.operators import aggregates, blending, metrics
from sessionlift.operators.joins import lookup_join
from sessionlift.plans.blending import blend_validation_score, blend_weight_search
from tests.support import column


def test_daily_shares_are_null_when_daily_total_is_zero(spark):
    df = spark.createDataFrame(
        [(0, "a", 1), (1, "a", 3), (2, "b", 0), (3, "b", None)],
        "id long, day string, x long",
    )
    assert column(aggregates.add_daily_shares(df, ["day"], ["x"]), "share_x") == [
        0.25,
        0.75,
        None,
        None,
    ]


def test_daily_counts_are_joined_to_every_row(spark):
    rows = [(0, "a", "7"), (1, "a", "7"), (2, "a", "07"), (3, "b", "7")]
    df = spark.createDataFrame(rows, "id long, day string, v string")
    joined_df = lookup_join(
        df, aggregates.daily_activity(df, ["day"], visitor="v"), ["day"]
    )
    assert column(joined_df, "sessions") == [3, 3, 3, 1]
    assert column(joined_df, "visitors") == [2, 2, 2, 1]


def test_rolling_mean_uses_28_day_window_with_7_day_minimum(spark):
    means = column(
        aggregates.rolling_daily_mean(spark.range(1, 31), "id", date="id"),
        "rolling_mean",
    )
    assert means[:7] == [None] * 6 + [4]
    assert means[-1] == 16.5


def test_visitor_rollup_sums_nulls_to_zero(spark):
    df = spark.createDataFrame([("v", None, None)] * 2, "key string, x long, y long")
    assert aggregates.visitor_rollup(df, ["key"], ["x"], "y").collect() == [
        ("v", 2, 0, None, None, None, 0)
    ]


def test_rmse(spark):
    df = spark.createDataFrame([(0, 3), (0, 4)], "y long, p long")
    assert metrics.rmse(df, "y", "p").first()[0] == math.sqrt(12.5)


def test_stable_sum_is_order_independent(spark):
    rng = np.random.default_rng(1)
    values = rng.uniform(1, 2, 50)
    rows = [
        (permutation_id, float(x))
        for permutation_id in range(20)
        for x in rng.permutation(values)
    ]
    sums_df = (
        spark.createDataFrame(rows, "id long, x double")
        .groupBy("id")
        .agg(stable_sum(F.col("x")).alias("sum"))
    )
    assert set(column(sums_df, "sum")) == {math.fsum(values)}


def test_blend_averages_revenue_without_overflow(spark):
    rows = [(0, 0.0, math.log(9)), (1, 800.0, 800.0), (2, -60.0, -60.0), (3, 1.0, None)]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    blended_df = blending.blend_predictions(df, {"a": 0.5, "b": 0.5})
    assert column(blended_df, "predicted_log_revenue") == [
        pytest.approx(math.log(5)),
        800,
        -60,
        None,
    ]


def test_blend_weights_must_sum_to_one(spark):
    with pytest.raises(ValueError, match="add up to 1"):
        blending.blend_predictions(spark.range(1), {"a": 0.5, "b": 0.6})


def generate_random_predictions(seed):
    return np.expm1(
        np.random.default_rng(seed).uniform([0, -3, -3], [18, 18, 18], size=(200, 3))
    ).tolist()


@pytest.mark.parametrize(
    "rows",
    [
        generate_random_predictions(0),
        generate_random_predictions(1),
        [[0.0, 1e8, 0.0], [0.0, 0.0, 2e8]],
        [[30.0, 100.0, 0.0]],
        [[5.0, 2.0, 2.0]],
        [[0.0, 1e307, -1 + 1e-15], [3.0, -1 + 1e-15, 1e300]],
    ],
)
def test_weight_search_matches_exhaustive_grid_search(spark, rows):
    revenue, a, b = np.array(rows).T
    weights = np.arange(1001)[:, None] / 1000
    rmses = np.sqrt(
        np.mean(
            (np.log1p(revenue) - np.log(weights * (1 + a) + (1 - weights) * (1 + b)))
            ** 2,
            axis=1,
        )
    )
    df = spark.createDataFrame(
        [*rows, [1.0, -1.0, 1.0], [1.0, 1.0, math.nan]],
        "revenue double, a double, b double",
    )
    result = blending.search_blend_weight(df, "a", "b", "revenue").first()
    assert result.scored == len(rows)
    assert result.best_rmse == pytest.approx(rmses.min(), abs=1e-12)
    assert result.best_rmse == pytest.approx(
        rmses[round(result.weight_a * 1000)], abs=1e-12
    )
    assert result.even_rmse == pytest.approx(rmses[500])


def test_weight_search_returns_nulls_without_scorable_rows(spark):
    df = spark.createDataFrame([(1.0, None, 1.0)], "revenue double, a double, b double")
    assert blending.search_blend_weight(df, "a", "b", "revenue").collect() == [
        (0, None, None, None)
    ]


def test_tuned_blend_is_no_worse_than_baselines(spark, awkward_dir):
    tuned = blend_weight_search(spark, str(awkward_dir)).first()
    baseline = blend_validation_score(spark, str(awkward_dir)).first()
    assert (tuned.scored, tuned.even_rmse) == (
        baseline.scored,
        pytest.approx(baseline.rmse_blend),
    )
    assert (
        tuned.best_rmse
        <= min(baseline.rmse_a, baseline.rmse_b, baseline.rmse_blend) + 1e-12
    )
