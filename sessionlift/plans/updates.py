"""Incremental jobs that apply a change feed of late-arriving and corrected sessions to persisted tables.

The first run in an ``output`` directory bootstraps the tables from the train export. Later runs only apply their feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlift.operators import incremental
from sessionlift.operators.incremental import ACTIVITY_COLUMNS, DELIVERY_ORDER
from sessionlift.schema import DAY, FLAT_COLUMNS, REVENUE, ROW_ID, SESSION_KEY, VISITOR
from sessionlift.sources.sessions import FEED, TRAIN, read_sessions
from sessionlift.storage.scratch import output_folder
from sessionlift.storage.tables import KeyedTable, PartitionedTable


def _read_exported_sessions(
    spark: SparkSession, data_dir: str, columns: list[str]
) -> DataFrame:
    return incremental.to_initial_versions(
        read_sessions(spark, data_dir, [*columns, ROW_ID], TRAIN)
    )


def _read_feed(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return read_sessions(spark, data_dir, [*columns, *DELIVERY_ORDER], FEED)


def merge_session_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into the table of flattened train sessions, and return each session's merge outcome."""
    sessions_table = KeyedTable(
        spark, f"{output_folder(spark, output, 'merge')}/current_sessions", SESSION_KEY
    )
    if not sessions_table.exists():
        sessions_table.write(
            _read_exported_sessions(spark, data_dir, list(FLAT_COLUMNS))
        )
    incremental.merge_feed(
        sessions_table, _read_feed(spark, data_dir, list(FLAT_COLUMNS))
    )
    outcome = F.when(F.col("delivery_id").isNull(), "kept").when(
        F.col(ROW_ID).isNull(), "inserted"
    )
    output_cols = [
        ROW_ID,
        "delivery_id",
        DAY,
        "channel_grouping",
        *ACTIVITY_COLUMNS,
        REVENUE,
    ]
    return sessions_table.read().select(
        *SESSION_KEY, outcome.otherwise("updated").alias("outcome"), *output_cols
    )


def refresh_visitor_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the visitor rollup table, recomputing only the visitors affected by the feed."""
    output_dir = output_folder(spark, output, "refresh")
    columns = [*SESSION_KEY, *ACTIVITY_COLUMNS, REVENUE]
    sessions_table = KeyedTable(
        spark, f"{output_dir}/session_totals", SESSION_KEY, bucket_keys=[VISITOR]
    )
    visitors_table = KeyedTable(spark, f"{output_dir}/visitor_totals", [VISITOR])
    if not sessions_table.exists():
        sessions_table.write(_read_exported_sessions(spark, data_dir, columns))
    if not visitors_table.exists():
        incremental.write_visitor_table(visitors_table, sessions_table.read())
    incremental.refresh_visitors(
        visitors_table, sessions_table, _read_feed(spark, data_dir, columns)
    )
    return visitors_table.read()


def refresh_daily_shares(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the date partitions affected by the feed, recomputing each session's share of the daily totals."""
    output_dir = output_folder(spark, output, "refresh")
    columns = [*SESSION_KEY, DAY, *ACTIVITY_COLUMNS]
    shares_table = PartitionedTable(spark, f"{output_dir}/daily_shares", DAY)
    locations_table = KeyedTable(spark, f"{shares_table.path}/locations", SESSION_KEY)
    if not shares_table.exists():
        incremental.write_daily_shares(
            shares_table,
            _read_exported_sessions(spark, data_dir, columns)
            .drop(ROW_ID)
            .fillna(0, ACTIVITY_COLUMNS),
        )
    incremental.refresh_shares(
        shares_table,
        locations_table,
        _read_feed(spark, data_dir, columns).fillna(0, ACTIVITY_COLUMNS),
    )
    output_cols = [
        f"{prefix}_{measure}"
        for measure in ACTIVITY_COLUMNS
        for prefix in ("daily", "share")
    ]
    return shares_table.read().select(*SESSION_KEY, DAY, *output_cols, "day_touched")
