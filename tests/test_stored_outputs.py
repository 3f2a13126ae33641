"""Tests that read back the jobs' side outputs and compare them with hand-computed values."""

from __future__ import annotations

import math

import pytest

from sessionlift.operators.feature_tables import build_visitor_features
from sessionlift.plans import blending, encoding
from sessionlift.sources.csv_files import scan_csv_as_strings
from sessionlift.storage.tables import Table
from tests.support import collect_as_dict, add_row_numbers, session, write_inputs


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    train_rows = [
        session(
            "a", 1, browser="Opera", hits="1", city_id="10", transaction_revenue="5"
        ),
        session(
            "b", 2, browser="Edge", hits="9", city_id="20", transaction_revenue="7"
        ),
        session("c", 3, browser="Opera", hits="2", city_id="30", country="Peru"),
    ]
    test_rows = [
        session("d", 4, row_id=7, browser="Edge", hits="4", city_id="40"),
        session("e", 5, row_id=8, browser="Lynx", hits="3", city_id="15"),
    ]
    base_gain_row = {"model_name": "a", "model_level": "session", "feature": "hits"}
    tables = {
        "sessions_train": add_row_numbers(train_rows),
        "sessions_test": test_rows,
        "session_oof": [{"row_id": 0, "fold": 4}, {"row_id": 2, "fold": 9}],
        "fold_gains": [
            base_gain_row | {"fold": 1, "gain": 1.0},
            base_gain_row | {"fold": 2, "gain": 3.0},
        ],
        "tuning_trials": [
            {"trial_id": n, "search_name": "s", "tree_depth": n + 0.9} for n in (3, 4)
        ],
        "trial_curves": [
            {"trial_id": n, "fold": 1, "valid_rmse": [9.0 - n]} for n in (3, 4)
        ],
        "visitor_template": [{"full_visitor_id": visitor} for visitor in "de"],
        "visitor_scores": [
            {
                "full_visitor_id": visitor,
                "model_name": model,
                "predicted_log_revenue": 1.5,
            }
            for visitor, model in ("da", "db", "ea")
        ],
    }
    return str(write_inputs(tmp_path_factory.mktemp("inputs"), **tables))


def test_label_encoded_test_sessions_are_exported(spark, data_dir, tmp_path):
    encoding.apply_train_codes(spark, data_dir, str(tmp_path))
    export_df = scan_csv_as_strings(spark, f"{tmp_path}/coded_test_sessions")
    assert collect_as_dict(export_df, "row_id", "code_browser") == {"7": "1", "8": "-1"}


def test_visitors_with_missing_predictions_are_reported(spark, data_dir, tmp_path):
    blending.blend_submission(spark, data_dir, str(tmp_path))
    assert scan_csv_as_strings(spark, f"{tmp_path}/unpredicted_visitors").collect() == [
        ("e", "1.5", None)
    ]


def test_category_means_are_computed_out_of_fold(spark, data_dir):
    means = collect_as_dict(
        encoding.out_of_fold_category_means(spark, data_dir),
        "row_id",
        "fold",
        "mean_browser",
        "mean_city",
    )
    log_revenue = pytest.approx(math.log(6))
    half_log_revenue = pytest.approx(math.log(6) / 2)
    assert means == {0: (4, 0, 0), 2: (9, log_revenue, log_revenue)} | dict.fromkeys(
        [1, 7, 8], (None, None, half_log_revenue)
    )


def test_append_compaction_preserves_rows_and_metadata(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for batch in range(5):
        table.append(spark.range(batch, batch + 1), {"batch": batch}, merge_parts=2)
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3, 4]
    assert (len(table.folders()), table.notes()["batch"]) == (2, 4)


def test_visitor_feature_sum_does_not_overflow_int64(spark):
    sessions_df = spark.range(4).selectExpr(
        "false AS is_test",
        "'kiosk' AS full_visitor_id",
        f"{2**62} AS daily_hits",
        "1D AS prediction",
    )
    visitors_df = build_visitor_features(
        sessions_df.selectExpr("*", "1L AS transaction_revenue"), ["daily_hits"]
    )
    assert visitors_df.select("daily_hits_sum", "daily_hits_mean").collect() == [
        (2.0**64, 2.0**62)
    ]
