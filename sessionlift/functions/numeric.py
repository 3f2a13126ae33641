"""Numeric expressions for revenue and predictions. *Linear* scale is raw revenue; *log* scale is ln(1 + revenue)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_STABLE_SUM_SCALE = float(2**20)


def finite_or_null(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return F.when(F.abs(value) < math.inf, value)


def valid_prediction_or_null(prediction: Column) -> Column:
    """Return the linear-scale prediction if it is a valid ``log1p`` input (finite and above -1), else null."""
    return F.when((prediction > -1) & (prediction < math.inf), prediction)


def clamped_log1p(prediction: Column) -> Column:
    """Convert a linear-scale prediction to log scale, mapping negative, NaN and null values to 0."""
    return F.log1p(
        F.greatest(F.nanvl(prediction.cast("double"), F.lit(0.0)), F.lit(0.0))
    )


def root_mean_square(error: Column) -> Column:
    """Aggregate function: compute the root mean square of the non-null errors."""
    return F.sqrt(F.avg(error * error))


def log_rmse(revenue: Column, prediction: Column) -> Column:
    """Aggregate function: compute the log-scale RMSE of linear-scale predictions, ignoring invalid ones."""
    return root_mean_square(
        F.log1p(revenue) - F.log1p(valid_prediction_or_null(prediction))
    )


def stable_sum(value: Column) -> Column:
    """Aggregate function: compute a sum that is independent of row order, for results where ties matter.

    Each value is split into a quantized part and a remainder. Both have few enough bits to sum without rounding error
    over thousands of rows; beyond that, this is as accurate as a regular sum.
    """
    quantized = F.coalesce(
        finite_or_null(F.rint(value * _STABLE_SUM_SCALE) / _STABLE_SUM_SCALE), value
    )
    return F.sum(quantized) + F.sum(F.nanvl(value - quantized, F.lit(0.0)))
