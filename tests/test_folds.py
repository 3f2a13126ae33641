"""Fold assignments are balanced, shuffled, and deterministic for a given set of keys and seed."""

from __future__ import annotations

import pytest

from sessionlift.operators.folds import group_kfold, shuffled_kfold
from sessionlift.plans import folds
from tests.support import collect_as_dict


def assert_balanced(assignments, k):
    sizes = assignments.value_counts()
    assert sorted(sizes.index) == list(range(1, k + 1))
    assert sizes.max() - sizes.min() <= 1


def assert_shuffled(folds_pdf):
    ordered_folds = folds_pdf.sort_values("row_id").fold
    assert 0.15 < (ordered_folds == ordered_folds.shift()).mean() < 0.25


def test_group_folds_assign_each_visitor_to_one_fold(spark, awkward_dir):
    folds_pdf = folds.visitor_group_folds(spark, str(awkward_dir)).toPandas()
    visitors = folds_pdf[["full_visitor_id", "fold"]].drop_duplicates()
    assert folds_pdf.row_id.is_unique
    assert visitors.full_visitor_id.is_unique
    assert_balanced(visitors.fold, 10)


def test_shuffled_folds(spark, data_root):
    folds_pdf = folds.shuffled_session_folds(
        spark, str(data_root / "sf0.01")
    ).toPandas()
    assert_balanced(folds_pdf.fold, 5)
    assert_shuffled(folds_pdf)


def test_stratified_folds(spark, data_root):
    folds_pdf = folds.stratified_session_folds(
        spark, str(data_root / "sf0.01")
    ).toPandas()
    assert set(folds_pdf.converted) == {0, 1}
    for _, stratum in folds_pdf.groupby("converted"):
        assert_balanced(stratum.fold, 5)
    assert_shuffled(folds_pdf)


def test_shuffled_kfold_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(500)
    assignments = collect_as_dict(shuffled_kfold(df, ["id"]), "id", "fold")
    assert (
        collect_as_dict(shuffled_kfold(df.repartition(3, "id"), ["id"]), "id", "fold")
        == assignments
    )
    assert (
        collect_as_dict(shuffled_kfold(df, ["id"], seed=1), "id", "fold") != assignments
    )


def test_group_folds_are_stable_when_rows_are_added_to_existing_groups(
    spark, no_broadcast
):
    small_df = spark.range(7)
    large_df = spark.range(900).selectExpr("least(id, 6) AS id")
    assert collect_as_dict(
        group_kfold(small_df, ["id"], 3), "id", "fold"
    ) == collect_as_dict(group_kfold(large_df, ["id"], 3), "id", "fold")


def test_hashed_folds_are_stable_when_groups_are_added(spark):
    before, after = (
        collect_as_dict(group_kfold(spark.range(n), ["id"], exact=False), "id", "fold")
        for n in (50, 500)
    )
    assert before.items() <= after.items()
    assert set(after.values()) == set(range(1, 11))


def test_rejects_single_fold(spark):
    with pytest.raises(ValueError, match="two folds"):
        shuffled_kfold(spark.range(5), ["id"], k=1)
