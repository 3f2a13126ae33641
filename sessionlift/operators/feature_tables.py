"""Session and visitor feature tables for the stacked models, built from the raw train and test sessions."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlift.functions.calendar import CALENDAR_PARTS
from sessionlift.functions.numeric import finite_or_null
from sessionlift.functions.text import cross_name
from sessionlift.operators.aggregates import (
    daily_totals,
    add_key_counts,
    add_daily_shares,
    visitor_rollup,
)
from sessionlift.operators.columns import (
    cast_columns,
    add_conversion_label,
    fill_missing,
    flag_to_int,
    flag_id_time_mismatch,
    nullify_placeholders,
    project_sessions,
)
from sessionlift.operators.derive import (
    add_calendar_parts,
    add_category_crosses,
    epoch_to_timestamp,
    add_grid_crosses,
    add_triple_crosses,
)
from sessionlift.operators.encoders import target_encode
from sessionlift.operators.joins import join_on_row_key, null_safe_join
from sessionlift.operators.nested import flatten_sessions
from sessionlift.operators.skew import find_hot_keys
from sessionlift.operators.windows import SkewSafeWindow, gap_columns
from sessionlift.presets import CALENDAR_PAIRS, CROSSES, NAMED_PAIRS, NO_NEIGHBOUR_GAP
from sessionlift.schema import (
    DAY,
    FLAGS,
    REVENUE,
    ROW_KEY,
    SPLIT,
    START_TIME,
    TEXT_CATEGORIES,
    TOTALS,
    VISITOR,
)
from sessionlift.session import scaled_shuffle_partitions
from sessionlift.storage.scratch import bucketed, materialize

CATEGORIES_AND_CROSSES = (*TEXT_CATEGORIES, *map(cross_name, CROSSES))
TARGET_ENCODED_COLUMNS = (
    *TEXT_CATEGORIES,
    *FLAGS,
    *CALENDAR_PARTS,
    *map(cross_name, CALENDAR_PAIRS),
    "id_mismatch",
    "visit_id_count",
    *map(cross_name, CROSSES),
)
DAILY_MEASURES = ("hits", "pageviews", "visit_number")

# Columns that identify a session or leak its label. They are never used as model features.
NON_FEATURE_COLUMNS = (
    *ROW_KEY,
    VISITOR,
    DAY,
    "visit_id",
    "visit_number",
    START_TIME,
    "visit_time",
    "converted",
)

SESSION_VALUE_COLUMNS = (
    *(f"te_{name}" for name in TARGET_ENCODED_COLUMNS),
    *TOTALS,
    "prev_gap",
    "next_gap",
    "visitor_mean_hits",
    "visitor_mean_pageviews",
    "visitor_max_visit_number",
    *(f"{kind}_{measure}" for measure in DAILY_MEASURES for kind in ("daily", "share")),
)
SESSION_FEATURES = tuple(name for name in SESSION_VALUE_COLUMNS if name != REVENUE)

_SESSIONS_PER_TASK = 200_000
_ROLLED_UP_CELLS_PER_TASK = 5_000_000


def clean_flat_sessions(flat_df: DataFrame) -> DataFrame:
    """Replace placeholders with nulls and add the conversion label before filling missing numbers with 0."""
    labelled = add_conversion_label(nullify_placeholders(flat_df, TEXT_CATEGORIES))
    return flag_to_int(
        fill_missing(labelled, dict.fromkeys([*TOTALS, "visit_number"], 0)),
        "is_true_direct",
    )


def clean_and_cross_categories(flat_df: DataFrame) -> DataFrame:
    """Replace placeholders in the text categories with nulls and add their feature crosses."""
    with_pair_crosses = add_category_crosses(
        nullify_placeholders(flat_df, TEXT_CATEGORIES), NAMED_PAIRS
    )
    return add_triple_crosses(add_grid_crosses(with_pair_crosses))


def visitor_behavior_columns(visits: SkewSafeWindow) -> dict[str, Column]:
    """Return window expressions for each visitor's mean hits, mean pageviews and maximum visit number."""
    return {
        "visitor_mean_hits": visits.mean("hits"),
        "visitor_mean_pageviews": visits.mean("pageviews"),
        "visitor_max_visit_number": visits.max("visit_number"),
    }


def build_session_features(
    raw_df: DataFrame,
    stored_rates: Callable[[DataFrame], DataFrame] | DataFrame = materialize,
) -> DataFrame:
    """Build the main feature table: 71 target-encoded columns, session totals, and visitor and daily features.

    Conversion rates are fitted on the train rows; all other statistics use both splits. Visitor and daily features
    are added while rows are still narrow and the result is bucketed by row key, so wide rows with crosses or rates are
    never shuffled, regardless of dictionary size. Partition and bucket counts scale with the number of sessions,
    which bounds the sort size per task.

    See :func:`target_encode` for ``stored_rates``. If it is a DataFrame of rates from an earlier run, only the test
    rows are encoded and returned; train rows are dropped once the visitor and daily features are computed.
    """
    is_scoring = isinstance(stored_rates, DataFrame)
    resolve_rates = (lambda _: stored_rates) if is_scoring else stored_rates
    sessions = materialize(
        clean_flat_sessions(
            project_sessions(flatten_sessions(raw_df, batched=True), ROW_KEY)
        )
    )
    with scaled_shuffle_partitions(sessions, _SESSIONS_PER_TASK):
        visits = SkewSafeWindow(sessions, [VISITOR], [DAY, *ROW_KEY])
        with_visitor_stats = visits.with_columns(
            add_key_counts(sessions, "visit_id"),
            **gap_columns(visits, START_TIME, NO_NEIGHBOUR_GAP),
            **visitor_behavior_columns(visits),
        )
        with_daily_stats = add_daily_shares(
            with_visitor_stats,
            [DAY],
            DAILY_MEASURES,
            daily_totals(sessions, [DAY], DAILY_MEASURES),
        )
        to_encode = (
            with_daily_stats.filter(F.col(SPLIT)) if is_scoring else with_daily_stats
        )
        enriched = bucketed(
            flag_id_time_mismatch(add_calendar_parts(epoch_to_timestamp(to_encode))),
            ROW_KEY,
        )
        crossed = add_category_crosses(enriched, CALENDAR_PAIRS + CROSSES)
        encoded = target_encode(
            crossed,
            TARGET_ENCODED_COLUMNS,
            "converted",
            fit_on=~F.col(SPLIT),
            stored_rates=resolve_rates,
        )
    return encoded.selectExpr(*NON_FEATURE_COLUMNS, *SESSION_VALUE_COLUMNS)


def build_visitor_features(
    predicted_sessions: DataFrame,
    features: Sequence[str] = SESSION_FEATURES,
    keys: Sequence[str] = (SPLIT, VISITOR),
) -> DataFrame:
    """Aggregate the session features and linear-scale ``prediction`` to one row per split and visitor.

    Features are cast to double because a very active visitor's sum of daily totals grows quadratically with the data.
    A partial aggregate is four times as wide as a session row and rarely combines two sessions, so the sessions are
    shuffled directly into partitions of bounded size, and only hot keys are pre-aggregated. The input is read several
    times, so it should be backed by materialized tables.
    """
    casts = {
        name: "double"
        for name, dtype in predicted_sessions.dtypes
        if name in features and dtype != "double"
    }
    sessions = cast_columns(predicted_sessions, casts)
    value_cols = [*features, "prediction"]
    parallelism = sessions.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(sessions.count() * len(value_cols) / _ROLLED_UP_CELLS_PER_TASK),
        parallelism,
    )
    hot_keys = F.broadcast(materialize(find_hot_keys(sessions, keys)))
    hot_df, regular_df = (
        null_safe_join(sessions, hot_keys, keys, how)
        for how in ("left_semi", "left_anti")
    )
    return visitor_rollup(
        regular_df.repartition(num_partitions, *keys), keys, value_cols
    ).union(visitor_rollup(hot_df, keys, value_cols))


def attach_recorded_predictions(
    sessions: DataFrame, predictions: DataFrame, row_key: Sequence[str]
) -> DataFrame:
    """Join an earlier run's linear-scale ``prediction``, using null where it is missing or not finite."""
    cleaned = predictions.select(
        *row_key, finite_or_null(F.col("prediction")).alias("prediction")
    )
    return join_on_row_key(sessions, cleaned, row_key, "left")
