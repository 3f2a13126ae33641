"""Tests for train/test distribution drift against hand-computed results."""

from __future__ import annotations

import pytest

from sessionlift.operators.drift import distribution_drift

FEATURES = {
    "equal": "id div 4 % 10 / 7",
    "shifted": "id div 4 + IF(id % 4 = 0, 250, 0)",
    "mostly_zero": "IF(id % 4 = 0 AND id < 40, 5, IF(id % 3 = 0, -0.0D, 0.0D))",
    "apart": "IF(id % 4 = 0, 1, IF(id % 4 = 1, double('NaN'), 0))",
    "train_only": "nullif(id % 4, 0)",
}


@pytest.fixture
def rows(spark):
    feature_exprs = (f"{sql} AS {name}" for name, sql in FEATURES.items())
    return spark.range(4000).selectExpr("id % 4 = 0 AS is_test", *feature_exprs)


def test_distances_are_exact_across_blocks_and_ties(rows):
    report = {
        row[0]: row[1:] for row in distribution_drift(rows, list(FEATURES)).collect()
    }
    assert report["equal"][-1] == 0
    assert report["shifted"] == pytest.approx((0, 0, 499.5, 749.5, 0.25))
    assert report["mostly_zero"] == pytest.approx((0, 0, 0, 0.05, 0.01))
    assert report["apart"] == (1 / 3, 0, 0, 1, 1)
    assert report["train_only"] == (0, 1, 2, None, None)


def test_empty_input_reports_every_feature(rows):
    report = distribution_drift(rows.limit(0), list(FEATURES)).collect()
    assert sorted(report) == [(name, *[None] * 5) for name in sorted(FEATURES)]
