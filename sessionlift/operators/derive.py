"""Row-level derived features: calendar parts, feature crosses and category buckets."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlift import presets
from sessionlift.functions.calendar import CALENDAR_PARTS, to_utc_timestamp
from sessionlift.functions.text import (
    MISSING_TEXT,
    CategoryRule,
    cross_features,
    cross_name,
    family,
)
from sessionlift.schema import START_TIME


def epoch_to_timestamp(
    df: DataFrame, column: str = START_TIME, name: str = "visit_time"
) -> DataFrame:
    """Add a UTC timestamp column converted from epoch seconds."""
    return df.withColumn(name, to_utc_timestamp(F.col(column)))


def add_calendar_parts(
    df: DataFrame, time_col: str = "visit_time", parts: Collection[str] = CALENDAR_PARTS
) -> DataFrame:
    """Add ``hour``, ``day``, ``weekday``, ``month`` and ``week``, or the subset given in ``parts``."""
    return df.withColumns({part: CALENDAR_PARTS[part](time_col) for part in parts})


def add_category_crosses(
    df: DataFrame,
    crosses: Sequence[Sequence[str]] = presets.CROSSES,
    fill_null_cols: Collection[str] = ("ad_content",),
) -> DataFrame:
    """Add one string column ``a_x_b`` per feature cross, null if any input outside ``fill_null_cols`` is null.

    Most sessions do not come from an ad, so by default null ad content is filled with ``nan`` to preserve the cross.
    """
    return df.withColumns(
        {
            cross_name(columns): cross_features(columns, fill_null_cols)
            for columns in crosses
        }
    )


def add_grid_crosses(
    df: DataFrame,
    left_cols: Sequence[str] = presets.GEO_COLUMNS,
    right_cols: Sequence[str] = presets.GEO_CROSS_COLUMNS,
) -> DataFrame:
    """Cross every column in ``left_cols`` with every column in ``right_cols``."""
    return add_category_crosses(df, list(product(left_cols, right_cols)))


def add_triple_crosses(
    df: DataFrame, triples: Sequence[Sequence[str]] = presets.TRIPLES
) -> DataFrame:
    """Add three-way crosses. By default, ad content and medium are each crossed with source and country."""
    return add_category_crosses(df, triples)


def bucket_by_rules(
    df: DataFrame, column: str, rules: Sequence[CategoryRule], name: str | None = None
) -> DataFrame:
    """Bucket a string column, in place or as ``name``. Rules match the lowercased value, or ``nan`` for null."""
    lowercased_df = df.withColumn(
        "_lowered", F.coalesce(F.lower(column), F.lit(MISSING_TEXT))
    )
    return lowercased_df.withColumn(
        name or column, family(F.col("_lowered"), rules)
    ).drop("_lowered")


def bucket_browser(
    df: DataFrame, column: str = "browser", name: str | None = None
) -> DataFrame:
    """Keep the major browsers and group the rest into mobile and other buckets."""
    return bucket_by_rules(df, column, presets.BROWSER_RULES, name)


def bucket_ad_content(
    df: DataFrame, column: str = "ad_content", name: str | None = None
) -> DataFrame:
    """Bucket ad content by the first matching substring."""
    return bucket_by_rules(df, column, presets.AD_CONTENT_RULES, name)


def bucket_source(
    df: DataFrame, column: str = "source", name: str | None = None
) -> DataFrame:
    """Bucket traffic sources by the first matching keyword."""
    return bucket_by_rules(df, column, presets.SOURCE_RULES, name)
