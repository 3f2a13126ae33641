"""Jobs that combine saved predictions from earlier model runs into final visitor-level predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlift.operators import aggregates
from sessionlift.operators.blending import (
    align_predictions,
    blend_predictions,
    score_blend,
    search_blend_weight,
)
from sessionlift.operators.joins import join_on_row_key
from sessionlift.schema import REVENUE, ROW_ID, VISITOR
from sessionlift.sources.csv_files import (
    scan_submission,
    write_predictions_csv,
    write_submission,
)
from sessionlift.sources.inputs import read_input
from sessionlift.sources.sessions import TEST, TRAIN, read_sessions
from sessionlift.storage.scratch import cached, materialize, output_folder

_MODELS = ("a", "b")


def _load_test_predictions(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    template_df = read_input(spark, data_dir, "visitor_template").select(
        VISITOR, F.lit(True).alias("in_template")
    )
    scores_df = read_input(spark, data_dir, "visitor_scores")
    return align_predictions(
        template_df, scores_df, "predicted_log_revenue", _MODELS, how
    )


def _load_train_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    revenue_df = (
        read_sessions(spark, data_dir, [VISITOR, REVENUE], TRAIN)
        .groupBy(VISITOR)
        .agg(aggregates.total(REVENUE))
    )
    return align_predictions(
        revenue_df, read_input(spark, data_dir, "visitor_oof"), "oof_pred", _MODELS
    )


def sum_session_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sum the predicted session revenue for each test visitor and write the submission file."""
    sessions_df = read_sessions(spark, data_dir, [ROW_ID, VISITOR], TEST)
    scored_df = join_on_row_key(
        sessions_df, read_input(spark, data_dir, "session_scores"), [ROW_ID], "left"
    )
    visitors_df = materialize(aggregates.sum_session_predictions(scored_df, [VISITOR]))
    write_submission(
        visitors_df, f"{output_folder(spark, output, 'summed')}/submission"
    )
    return visitors_df


def align_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two models' predictions by visitor, with a ``status`` giving the reason if they cannot be blended."""
    a = F.col("a")
    b = F.col("b")
    in_template = F.col("in_template").isNotNull()
    status = (
        F.when(~in_template, "extra")
        .when(a.isNull() | b.isNull(), "missing")
        .when((a < 0) | (b < 0), "negative")
    )
    return _load_test_predictions(spark, data_dir, "full").select(
        VISITOR,
        in_template.alias("in_template"),
        a.alias("score_a"),
        b.alias("score_b"),
        F.coalesce("score_rows", F.lit(0)).alias("score_rows"),
        status.otherwise("ok").alias("status"),
    )


def blend_submission(
    spark: SparkSession, data_dir: str, output: str | None = None, weight_a: float = 0.5
) -> DataFrame:
    """Blend two models on the revenue scale, write the submission, and report visitors with missing predictions."""
    output_dir = output_folder(spark, output, "blend")
    aligned_df = _load_test_predictions(spark, data_dir, "left")
    with cached(
        blend_predictions(aligned_df, {"a": weight_a, "b": 1 - weight_a})
    ) as blended_df:
        missing_df = blended_df.filter(F.col("predicted_log_revenue").isNull())
        write_predictions_csv(
            missing_df, VISITOR, _MODELS, f"{output_dir}/unpredicted_visitors"
        )
        write_submission(blended_df, f"{output_dir}/submission")
    return scan_submission(spark, f"{output_dir}/submission")


def blend_validation_score(
    spark: SparkSession, data_dir: str, weight_a: float = 0.5
) -> DataFrame:
    """Evaluate two models' out-of-fold visitor predictions, and their blend, against actual revenue."""
    metrics_df = score_blend(
        _load_train_predictions(spark, data_dir),
        {"a": weight_a, "b": 1 - weight_a},
        REVENUE,
    )
    return metrics_df.drop("baseline_rmse")


def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the blend weight that minimizes out-of-fold error, and compare it with an equal-weight blend."""
    return search_blend_weight(
        _load_train_predictions(spark, data_dir), *_MODELS, REVENUE
    )
