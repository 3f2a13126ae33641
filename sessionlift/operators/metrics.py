"""Revenue prediction error metrics, feature importances and hyperparameter trial scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlift.functions.curves import early_stop, usable_curve
from sessionlift.functions.numeric import (
    log_rmse,
    root_mean_square,
    valid_prediction_or_null,
    stable_sum,
)
from sessionlift.operators.dictionary import unpivot_categories

EARLY_STOPPING_ROUNDS = 200


def rmse(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Return the root mean squared error as a single-row DataFrame."""
    return df.agg(
        root_mean_square(F.col(label).cast("double") - F.col(prediction)).alias("rmse")
    )


def fold_log_rmse(
    df: DataFrame, revenue: str, prediction: str = "prediction", fold: str = "fold"
) -> DataFrame:
    """Compute the log-scale RMSE of linear-scale predictions per fold, plus an overall row with a null fold.

    Predictions whose logarithm is undefined cannot be scored, so ``scored`` is reported alongside ``sessions``.
    """
    error = F.log1p(revenue) - F.log1p(valid_prediction_or_null(F.col(prediction)))
    agg_exprs = {
        "sessions": F.count("*"),
        "scored": F.count(error),
        "_squares": F.sum(error * error),
    }
    per_fold = df.groupBy(fold).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    overall = per_fold.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in agg_exprs)
    )
    combined = per_fold.unionByName(overall, allowMissingColumns=True)
    return combined.select(
        fold,
        "sessions",
        "scored",
        F.sqrt(F.try_divide("_squares", "scored")).alias("rmse"),
    )


def compare_predictors(
    df: DataFrame, revenue: str, predictors: Mapping[str, str]
) -> DataFrame:
    """Compute each predictor's log-scale RMSE on its scorable rows, and the RMSE of a mean baseline on those rows.

    ``predictors`` maps each name to a column of linear-scale predictions.
    """
    metric_structs = []
    for name, prediction in predictors.items():
        is_scored = valid_prediction_or_null(F.col(prediction)).isNotNull()
        metric_structs.append(
            F.struct(
                F.lit(name).alias("predictor"),
                F.count_if(is_scored).alias("scored"),
                log_rmse(F.col(revenue), F.col(prediction)).alias("rmse"),
                F.stddev_pop(F.when(is_scored, F.log1p(revenue))).alias(
                    "baseline_rmse"
                ),
            )
        )
    return df.agg(F.array(*metric_structs).alias("_rows")).select(F.inline("_rows"))


def errors_by_segment(
    df: DataFrame,
    dimensions: Sequence[str],
    revenue: str,
    prediction: str = "prediction",
) -> DataFrame:
    """Compute the log-scale RMSE of scorable linear-scale predictions per value (``segment``) of each ``dimension``."""
    scored = df.filter(valid_prediction_or_null(F.col(prediction)).isNotNull())
    log_scaled = scored.withColumns(
        {"_actual": F.log1p(revenue), "_predicted": F.log1p(prediction)}
    )
    segments = unpivot_categories(log_scaled, dimensions, ["_actual", "_predicted"])
    return segments.groupBy(
        F.col("feature").alias("dimension"), F.col("category").alias("segment")
    ).agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("_actual") > 0).alias("buyers"),
        F.avg("_actual").alias("mean_actual"),
        F.avg("_predicted").alias("mean_predicted"),
        root_mean_square(F.col("_actual") - F.col("_predicted")).alias("rmse"),
    )


def importance_summary(gains: DataFrame, model_keys: Sequence[str] = ()) -> DataFrame:
    """Compute each feature's total and mean ``gain``, raw and log-scaled, over the folds in which it appears."""
    log_gain = F.log1p(F.greatest("gain", F.lit(0.0)))
    return gains.groupBy(*model_keys, "feature").agg(
        F.count("*").alias("folds"),
        stable_sum(F.col("gain")).alias("total_gain"),
        (stable_sum(F.col("gain")) / F.count("*")).alias("mean_gain"),
        F.sum(log_gain).alias("total_log_gain"),
        F.avg(log_gain).alias("mean_log_gain"),
    )


def top_features(
    gains: DataFrame, model_keys: Sequence[str] = (), k: int = 40
) -> DataFrame:
    """Return each model's top ``k`` features by mean gain. Spark applies the limit before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy(*model_keys).orderBy(F.desc("mean_gain"), "feature")
    )
    ranked = importance_summary(gains, model_keys).select(
        *model_keys, "feature", "mean_gain", rank.alias("feature_rank")
    )
    return ranked.filter(F.col("feature_rank") <= k)


def top_feature_details(
    gains: DataFrame, model_keys: Sequence[str] = (), k: int = 40
) -> DataFrame:
    """Return the per-fold rows for :func:`top_features`, ranked by descending gain in ``list_position``."""
    position = F.row_number().over(
        Window.partitionBy(*model_keys).orderBy(F.desc("gain"), "feature", "fold")
    )
    return gains.join(
        top_features(gains, model_keys, k), [*model_keys, "feature"]
    ).withColumn("list_position", position)


def best_iteration(
    df: DataFrame, curve: str = "valid_rmse", patience: int = EARLY_STOPPING_ROUNDS
) -> DataFrame:
    """Replace each row's learning curve with its early stopping ``best_round``, ``best_rmse`` and ``stop_round``."""
    with_early_stop = df.withColumn(
        "_stop", early_stop(usable_curve(F.col(curve)), patience)
    )
    return with_early_stop.select("*", "_stop.*").drop("_stop", curve)


def score_trial_curves(
    curves: DataFrame, trial: str = "trial_id", patience: int = EARLY_STOPPING_ROUNDS
) -> DataFrame:
    """Compute each trial's ``cv_rmse``: the mean error across folds at the best of the ``rounds`` all folds reached."""
    # Pad every curve, even an empty one, with a round 0 so that its row count equals the number of folds.
    padded = F.array_prepend(usable_curve(F.col("valid_rmse")), 0.0)
    points = curves.select(trial, F.posexplode(padded).alias("_round", "_error"))
    round_means = points.groupBy(trial, "_round").agg(
        F.count("*").alias("_folds"),
        (stable_sum(F.col("_error")) / F.count("*")).alias("_mean"),
    )
    # The size of the collected list is bounded by the trial's longest input curve.
    trials = round_means.groupBy(trial).agg(
        F.max("_folds").alias("folds"),
        F.sort_array(F.collect_list(F.struct("_round", "_folds", "_mean"))).alias(
            "_all"
        ),
    )
    mean_curve = F.filter(
        "_all",
        lambda point: (point["_round"] > 0) & (point["_folds"] == F.col("folds")),
    )["_mean"]
    scored = best_iteration(
        trials.withColumns({"rounds": F.size(mean_curve), "_curve": mean_curve}),
        "_curve",
        patience,
    )
    return scored.select(
        trial, "folds", "rounds", "best_round", F.col("best_rmse").alias("cv_rmse")
    )


def best_trial(
    trials: DataFrame, search_keys: Sequence[str] = (), trial: str = "trial_id"
) -> DataFrame:
    """Return each search's trial with the lowest ``cv_rmse`` (the earliest on ties) and its ``scored_trials`` count."""
    trial_struct = F.struct(
        *(name for name in trials.columns if name not in search_keys)
    )
    best = (
        trials.filter(F.col("cv_rmse").isNotNull())
        .groupBy(*search_keys)
        .agg(
            F.count("*").alias("scored_trials"),
            F.min_by(trial_struct, F.struct("cv_rmse", trial)).alias("_best"),
        )
    )
    return best.select(*search_keys, "scored_trials", "_best.*")
