"""Blend visitor-level predictions from several models. Rows are always matched by key, never by position."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlift.functions.numeric import (
    finite_or_null,
    log_rmse,
    valid_prediction_or_null,
)
from sessionlift.schema import VISITOR
from sessionlift.storage.scratch import materialize

_WEIGHT_STEPS = 1000
_RATIO_BIN_WIDTH = 1 / 64


def pivot_models(
    predictions_df: DataFrame, value_col: str, models: Sequence[str], key: str = VISITOR
) -> DataFrame:
    """Pivot ``model_name`` to one column per model, nulling non-finite values, and count ``score_rows`` per key."""
    model_name = F.col("model_name")
    columns = [
        F.max(F.when(model_name == model, finite_or_null(F.col(value_col)))).alias(
            model
        )
        for model in models
    ]
    return (
        predictions_df.filter(model_name.isin(*models))
        .groupBy(key)
        .agg(*columns, F.count("*").alias("score_rows"))
    )


def align_predictions(
    template_df: DataFrame,
    predictions_df: DataFrame,
    value_col: str,
    models: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join one prediction column per model onto ``template_df``, which has one row per visitor."""
    return template_df.join(
        pivot_models(predictions_df, value_col, models), VISITOR, how
    )


def _validate_weights(weights: Mapping[str, float]) -> None:
    if (
        len(weights) < 2
        or min(weights.values()) < 0
        or not math.isclose(sum(weights.values()), 1)
    ):
        raise ValueError(
            f"A blend needs two or more non-negative weights that add up to 1, not {dict(weights)}"
        )


def blend_predictions(aligned_df: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Blend log-scale columns into ``predicted_log_revenue``, taking the weighted mean on the revenue scale."""
    _validate_weights(weights)
    # Subtract the largest prediction so the exponentials cannot overflow (log-sum-exp trick).
    max_prediction = F.greatest(*weights)
    weighted_expm1 = sum(
        weight * F.expm1(F.col(model) - max_prediction)
        for model, weight in weights.items()
    )
    return aligned_df.withColumn(
        "predicted_log_revenue", max_prediction + F.log1p(weighted_expm1)
    )


def score_blend(
    aligned_df: DataFrame, weights: Mapping[str, float], revenue_col: str
) -> DataFrame:
    """Return one row with the log RMSE of each linear-scale column and their blend, over rows valid for all models."""
    _validate_weights(weights)
    blend = sum(
        weight * valid_prediction_or_null(F.col(model))
        for model, weight in weights.items()
    )
    actual = F.when(blend.isNotNull(), F.col(revenue_col))
    return aligned_df.agg(
        F.count("*").alias("visitors"),
        F.count(blend).alias("scored"),
        *(log_rmse(actual, F.col(model)).alias(f"rmse_{model}") for model in weights),
        log_rmse(actual, blend).alias("rmse_blend"),
        F.stddev_pop(F.log1p(revenue_col)).alias("baseline_rmse"),
    )


def search_blend_weight(
    aligned_df: DataFrame, model_a: str, model_b: str, revenue_col: str
) -> DataFrame:
    """Return one row with the best weight for ``model_a``, in steps of 0.001, in a blend of two linear-scale columns.

    The error can have several local minima, so the search covers the full grid. Each weight's RMSE is first estimated
    from a histogram of the rows, and the few candidates that the error bound cannot rule out are then scored exactly.
    """
    columns = (
        F.log1p(revenue_col).alias("actual"),
        valid_prediction_or_null(F.col(model_a)).alias("a"),
        valid_prediction_or_null(F.col(model_b)).alias("b"),
    )
    pairs_df = materialize(aligned_df.select(*columns).dropna())
    equal_weight_step = _WEIGHT_STEPS // 2
    weight = F.col("step") / _WEIGHT_STEPS
    error = F.col("actual") - F.log(
        weight * (1 + F.col("a")) + (1 - weight) * (1 + F.col("b"))
    )
    candidates_df = pairs_df.withColumn(
        "step",
        F.explode(
            F.lit(sorted({equal_weight_step, *_find_candidate_weights(pairs_df)}))
        ),
    )
    scores_df = candidates_df.groupBy("step").agg(
        F.count("*").alias("rows"), F.sqrt(F.avg(error * error)).alias("rmse")
    )
    return scores_df.agg(
        F.coalesce(F.max("rows"), F.lit(0)).alias("scored"),
        F.min_by(weight, F.struct("rmse", "step")).alias("weight_a"),
        F.min("rmse").alias("best_rmse"),
        F.max(F.when(F.col("step") == equal_weight_step, F.col("rmse"))).alias(
            "even_rmse"
        ),
    )


def _find_candidate_weights(pairs_df: DataFrame) -> list[int]:
    """Return the weights, in thousandths, that could minimize the RMSE.

    With ``t = ln((1+a)/(1+b))`` and ``d`` the error of ``b`` alone, a row's error is ``d - g(t)``, where
    ``g(t) = ln(w e^t + 1 - w)``. Within each bin of ``t``, ``g`` is approximated by its tangent, so only per-bin sums
    are needed. Since ``g'' <= 1/4``, each row's error, and hence the RMSE, is off by at most ``width^2 / 32``.
    """
    log_ratio = F.log1p("a") - F.log1p("b")
    bin_center = F.rint(log_ratio / _RATIO_BIN_WIDTH) * _RATIO_BIN_WIDTH
    d = F.col("actual") - F.log1p("b")
    u = log_ratio - bin_center
    sum_terms = {"n": F.lit(1), "d": d, "u": u, "dd": d * d, "du": d * u, "uu": u * u}
    bins_df = pairs_df.groupBy(bin_center.alias("t")).agg(
        *(F.sum(term).alias(name) for name, term in sum_terms.items())
    )

    weight = F.col("step") / _WEIGHT_STEPS
    blend_ratio = weight * F.exp("t") + (1 - weight)
    tangents_df = bins_df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(_WEIGHT_STEPS)))
    ).withColumns(
        {
            "g": F.coalesce(F.log(blend_ratio), F.lit(math.nan)),
            "s": F.try_divide(weight * F.exp("t"), blend_ratio),
        }
    )
    squared_error = F.expr(
        "dd - 2 * g * d + n * g * g + coalesce(s * s * uu - 2 * s * (du - g * u), 0)"
    )
    estimated_rmse = F.sqrt(F.greatest(F.sum(squared_error) / F.sum("n"), F.lit(0.0)))
    rmse_by_step = dict(
        tangents_df.groupBy("step").agg(finite_or_null(estimated_rmse)).collect()
    )
    min_rmse = min(
        (rmse for rmse in rmse_by_step.values() if rmse is not None), default=0.0
    )
    return [
        step
        for step, rmse in rmse_by_step.items()
        if rmse is None or rmse <= min_rmse + _RATIO_BIN_WIDTH**2 / 16
    ]
