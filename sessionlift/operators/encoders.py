"""Categorical encoders. Each fits one long-format dictionary for all its columns in a single pass over the data."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlift.functions.text import MISSING_TEXT, cross_name
from sessionlift.operators.columns import fill_missing
from sessionlift.operators.derive import add_category_crosses
from sessionlift.operators.dictionary import (
    ENTRY_KEY,
    CategoryDictionary,
    unpivot_categories,
)
from sessionlift.operators.joins import null_safe_join
from sessionlift.operators.windows import with_position
from sessionlift.presets import CALENDAR_PAIRS
from sessionlift.schema import ROW_KEY
from sessionlift.storage.scratch import materialize, create_small_df

UNSEEN_CODE = -1

_SORTED_VALUES_PER_TASK = 3_000_000


def build_target_dictionary(
    df: DataFrame, features: Sequence[str], target: str = "converted"
) -> DataFrame:
    """Compute ``sessions``, ``conversions`` and the unsmoothed ``rate`` per category. Null is its own category."""
    grouped = unpivot_categories(df, features, [target]).groupBy(*ENTRY_KEY)
    counts = grouped.agg(
        F.count("*").alias("sessions"), F.sum(target).alias("conversions")
    )
    return counts.withColumn("rate", F.col("conversions") / F.col("sessions"))


def target_encode(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    fit_on: Column,
    row_key: Sequence[str] = ROW_KEY,
    stored_rates: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add ``te_<feature>``: the category's mean target over the ``fit_on`` rows, or null for unseen categories.

    A training row's own label leaks into its rate, so cross-validation scores on these columns are optimistic.
    ``stored_rates`` receives the rates as a lazy DataFrame and returns the table to encode with: either the same
    rates after persisting them, or the rates persisted by an earlier run.
    """
    rates = stored_rates(build_target_dictionary(df.filter(fit_on), features, target))
    return CategoryDictionary(rates, "rate").apply(df, features, "te_", row_key)


def fold_totals(
    df: DataFrame, features: Sequence[str], label: Column, folds: Sequence[int]
) -> DataFrame:
    """Compute ``totals`` per category: a flat array with the ``label`` sum and row count for each of ``folds``.

    Rows with a null ``fold`` are excluded. Null is its own category.
    """
    labelled = df.filter(F.col("fold").isNotNull()).withColumn("_label", label)
    unpivoted = unpivot_categories(labelled, features, ["fold", "_label"])
    sum_exprs = (
        f"sum(IF(fold = {fold}, double({term}), 0))"
        for fold in folds
        for term in ("_label", 1)
    )
    return unpivoted.groupBy(*ENTRY_KEY).agg(
        F.expr(f"cast(array({', '.join(sum_exprs)}) AS array<double>) AS totals")
    )


def held_out_mean_sql(
    totals: str, folds: Sequence[int], own_fold: str, held_out: int | None = None
) -> str:
    """Build SQL for the mean label from :func:`fold_totals`, excluding the row's ``own_fold`` and ``held_out``.

    The remaining folds are summed rather than derived by subtraction, so excluded labels cannot leak even through
    rounding error. The mean is null if the category does not occur in the remaining folds.
    """
    included_folds = [
        (2 * index, fold) for index, fold in enumerate(folds) if fold != held_out
    ]
    sum_sql, count_sql = (
        " + ".join(
            [
                "0",
                *(
                    f"IF({own_fold} <=> {fold}, 0, {totals}[{base + offset}])"
                    for base, fold in included_folds
                ),
            ]
        )
        for offset in (0, 1)
    )
    return f"try_divide({sum_sql}, {count_sql})"


def add_out_of_fold_means(
    df: DataFrame,
    features: Sequence[str],
    label: Column,
    row_key: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Add ``mean_<feature>``: the mean ``label`` of the row's category, excluding the row's own fold."""
    folds = sorted(row[0] for row in df.select("fold").dropna().distinct().collect())
    fold_means = F.array(
        *(
            F.expr(held_out_mean_sql("totals", folds, str(own_fold)))
            for own_fold in ["NULL", *folds]
        )
    )
    means = materialize(
        fold_totals(df, features, label, folds).select(
            *ENTRY_KEY, fold_means.alias("means")
        )
    )
    fold_indices = (
        F.when(F.col("fold") == fold, index) for index, fold in enumerate(folds, 1)
    )
    encoded = CategoryDictionary(means, "means").apply(df, features, "mean_", row_key)
    encoded = encoded.withColumn("_slot", F.coalesce(*fold_indices, F.lit(0)))
    return encoded.withColumns(
        {f"mean_{name}": F.get(f"mean_{name}", "_slot") for name in features}
    ).drop("_slot")


def build_first_seen_dictionary(
    df: DataFrame, features: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign each non-null category a zero-based ``code`` by first appearance in ``order``.

    The last column of ``order`` must be the row id. Spark computes the minimum of a struct with a sort-based
    aggregation, so the input is repartitioned if tasks would have too many values to sort.
    """
    unpivoted = unpivot_categories(df, features, order)
    num_partitions = math.ceil(df.count() * len(features) / _SORTED_VALUES_PER_TASK)
    if num_partitions > 1 and num_partitions > unpivoted.rdd.getNumPartitions():
        unpivoted = unpivot_categories(
            df.repartition(num_partitions, *order), features, order
        )
    first_seen = materialize(
        unpivoted.groupBy(*ENTRY_KEY).agg(F.min(F.struct(*order)).alias("_first"))
    )
    first_seen = first_seen.filter(F.col("category").isNotNull())
    codes = with_position(first_seen, ["_first"], "code", keys=["feature"])
    return codes.select(
        *ENTRY_KEY, "code", F.col("_first")[order[-1]].alias("first_row_id")
    )


def apply_codes(
    df: DataFrame,
    dictionary: DataFrame,
    features: Sequence[str],
    row_key: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Add ``code_<feature>`` from a materialized dictionary, using -1 for nulls and unseen categories."""
    encoded = CategoryDictionary(dictionary, "code").apply(
        df, features, "code_", row_key
    )
    return fill_missing(
        encoded, {f"code_{feature}": UNSEEN_CODE for feature in features}
    )


def add_calendar_crosses(
    df: DataFrame,
    pairs: Sequence[Sequence[str]] = CALENDAR_PAIRS,
    order: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Add ``a_x_b`` for each pair of calendar parts, encoded from 0 by first appearance in ``order``.

    Calendar parts have fewer than 130,000 combinations, which bounds the size of the windows and the broadcast.
    """
    parts = list(dict.fromkeys(part for pair in pairs for part in pair))
    combinations = add_category_crosses(
        df.groupBy(*parts).agg(F.min(F.struct(*order)).alias("_first")), pairs
    )
    cross_names = [cross_name(pair) for pair in pairs]
    unpivoted = unpivot_categories(combinations, cross_names, [*parts, "_first"])
    first_seen = unpivoted.withColumn(
        "_first", F.min("_first").over(Window.partitionBy(*ENTRY_KEY))
    )
    codes = first_seen.withColumn(
        "_code",
        F.dense_rank().over(Window.partitionBy("feature").orderBy("_first")) - 1,
    )
    return null_safe_join(
        df,
        F.broadcast(codes.groupBy(*parts).pivot("feature", cross_names).max("_code")),
        parts,
    )


def build_sorted_dictionary(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assign each category a zero-based ``code`` in code point order."""
    return with_position(
        materialize(unpivot_categories(df, features).distinct()),
        ["category"],
        "code",
        keys=["feature"],
    )


def label_encode(
    df: DataFrame,
    features: Sequence[str],
    row_key: Sequence[str] = ROW_KEY,
    fit_df: DataFrame | None = None,
) -> DataFrame:
    """Replace each feature with ``code_<feature>``, assigned in string sort order. Null is treated as ``nan``.

    Pass ``fit_df`` to fit on a source that has the same categories as ``df`` but is cheaper to compute.
    """
    dtypes = dict(df.dtypes)

    def to_string(name: str) -> Column:
        text = F.col(name).cast("string")
        text = (
            F.when(F.col(name), "True").when(~F.col(name), "False")
            if dtypes[name] == "boolean"
            else text
        )
        return F.coalesce(text, F.lit(MISSING_TEXT))

    string_cols = {name: to_string(name) for name in features}
    codes = materialize(
        build_sorted_dictionary(
            (df if fit_df is None else fit_df).withColumns(string_cols), features
        )
    )
    return apply_codes(df.withColumns(string_cols), codes, features, row_key).drop(
        *features
    )


def build_one_hot_layout(
    df: DataFrame, features: Sequence[str], null_category: bool = True
) -> DataFrame:
    """Assign each category an indicator ``position`` and ``name``, ordered by feature, then category, nulls last."""
    categories = unpivot_categories(df, features).filter(F.col("category").isNotNull())
    if null_category:
        nulls = create_small_df(
            df.sparkSession,
            ((name, None) for name in features),
            "feature string, category string",
        )
        categories = categories.union(nulls)
    indicators = materialize(
        categories.distinct().withColumn("_is_null", F.col("category").isNull())
    )
    name = F.concat_ws("_", "feature", F.coalesce("category", F.lit(MISSING_TEXT)))
    indexed = with_position(indicators, ["feature", "_is_null", "category"], "position")
    return indexed.select("feature", "category", "position", name.alias("name"))


def one_hot_positions(
    df: DataFrame,
    layout: DataFrame,
    features: Sequence[str],
    row_key: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Replace the features with ``ones``, the sorted one-hot indices in a materialized layout of any width."""
    encoded = CategoryDictionary(layout, "position").apply(
        df, features, "_position_", row_key
    )
    position_cols = [f"_position_{feature}" for feature in features]
    return encoded.withColumn(
        "ones", F.sort_array(F.array_compact(F.array(*position_cols)))
    ).drop(*features, *position_cols)
