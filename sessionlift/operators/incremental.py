"""Incremental table updates for late-arriving, corrected and duplicate sessions.

A session is keyed by visitor and start time. Its current version is its latest delivery or, if it has none, its last
row in the export. A newer version replaces the entire row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlift.operators.aggregates import add_daily_shares, visitor_rollup
from sessionlift.operators.joins import filter_by_keys, read_matching
from sessionlift.operators.rows import latest_rows
from sessionlift.schema import DAY, ROW_ID, SESSION_KEY, VISITOR
from sessionlift.storage.scratch import materialize
from sessionlift.storage.tables import KeyedTable, PartitionedTable

DELIVERY_ORDER = ("received_at", "delivery_id")
ACTIVITY_COLUMNS = ("hits", "pageviews")


def to_initial_versions(sessions: DataFrame) -> DataFrame:
    """Deduplicate exported sessions and add null delivery columns, so that any delivery supersedes them."""
    null_delivery_cols = {
        "received_at": F.lit(None).cast("timestamp_ntz"),
        "delivery_id": F.lit(None).cast("long"),
    }
    return latest_rows(sessions, SESSION_KEY, [ROW_ID]).withColumns(null_delivery_cols)


def select_newer_versions(
    table: KeyedTable, feed: DataFrame, previous_cols: Sequence[str] = ()
) -> DataFrame:
    """Return deliveries newer than the stored version, with that version's ``previous_cols`` in a ``previous`` struct.

    ``previous`` is null for a new session. The join key is unique on both sides, so the join cannot be skewed.
    """
    latest = materialize(latest_rows(feed, SESSION_KEY, DELIVERY_ORDER))
    existing = (
        read_matching(table, latest, SESSION_KEY) if table.exists() else latest.limit(0)
    )
    previous = existing.select(
        *SESSION_KEY, F.struct(*DELIVERY_ORDER, *previous_cols).alias("previous")
    )
    joined = latest.join(previous, list(SESSION_KEY), "left")
    return joined.filter(
        F.struct(*DELIVERY_ORDER)
        > F.struct(*(f"previous.{name}" for name in DELIVERY_ORDER))
    )


def merge_feed(sessions: KeyedTable, feed: DataFrame) -> None:
    """Upsert a feed into a table built by :func:`to_initial_versions`. Skip the commit if there are no changes."""
    newer = select_newer_versions(sessions, feed, [ROW_ID]).withColumn(
        ROW_ID, F.col("previous")[ROW_ID]
    )
    changes = materialize(newer.select(*sessions.read().columns))
    if not changes.isEmpty():
        sessions.upsert(changes)


def write_visitor_table(visitors: KeyedTable, sessions: DataFrame) -> None:
    """Build the visitor table from all sessions."""
    visitors.write(
        visitor_rollup(sessions, [VISITOR], ACTIVITY_COLUMNS).withColumn(
            "refreshed", F.lit(False)
        )
    )


def refresh_visitors(
    visitors: KeyedTable, sessions: KeyedTable, feed: DataFrame
) -> None:
    """Merge a feed and recompute the aggregates for only the visitors in it.

    Each visitor is recomputed from all their sessions, because a correction can lower a maximum. Visitors are taken
    from the whole feed, so a rerun also recovers from a failure after the merge.
    """
    merge_feed(sessions, feed)
    affected_visitors = materialize(feed.select(VISITOR).distinct())
    affected_sessions = filter_by_keys(
        read_matching(sessions, affected_visitors, [VISITOR]),
        affected_visitors,
        [VISITOR],
    )
    visitors.upsert(
        visitor_rollup(affected_sessions, [VISITOR], ACTIVITY_COLUMNS).withColumn(
            "refreshed", F.lit(True)
        )
    )


def write_daily_shares(shares: PartitionedTable, sessions: DataFrame) -> None:
    """Write each session's share of the daily totals, partitioned by day."""
    shares.write(
        add_daily_shares(materialize(sessions), [DAY], ACTIVITY_COLUMNS).withColumn(
            "day_touched", F.lit(False)
        )
    )


def sync_session_locations(locations: KeyedTable, shares: PartitionedTable) -> None:
    """Update the index of each session's day and delivery from the ``shares`` partitions changed since the last sync.

    The commit records which version of ``shares`` it reflects, so a job can safely fail between the two tables' commits.
    """
    current_version = shares.notes()["id"]
    synced_version = locations.notes()["built_from"] if locations.exists() else ""
    if synced_version == current_version:
        return
    changed_partitions = shares.partitions(since=synced_version)
    commit_metadata = {"built_from": current_version}
    sessions = shares.read_partitions(changed_partitions).select(
        *SESSION_KEY, DAY, *DELIVERY_ORDER
    )
    if changed_partitions == shares.partitions():
        locations.write(sessions, notes=commit_metadata)
    else:
        locations.upsert(
            sessions.filter(F.col("delivery_id").isNotNull()), commit_metadata
        )


def refresh_shares(
    shares: PartitionedTable, locations: KeyedTable, feed: DataFrame
) -> None:
    """Overwrite, in a single commit, the day partitions that a feed adds sessions to or removes sessions from.

    A correction does not include the session's previous day. To avoid scanning the other partitions, that day is
    looked up in the matching buckets of ``locations``, which :func:`sync_session_locations` maintains.
    """
    sync_session_locations(locations, shares)
    changes = materialize(select_newer_versions(locations, feed, [DAY]))
    affected_days = shares.partitions_of(
        changes.select(F.explode(F.array(DAY, f"previous.{DAY}")).alias(DAY)).dropna()
    )
    if not affected_days:
        return
    unchanged = shares.read_partitions(affected_days).join(
        changes, list(SESSION_KEY), "left_anti"
    )
    merged = materialize(
        unchanged.select(*feed.columns).union(changes.select(*feed.columns))
    )
    shares.replace_partitions(
        add_daily_shares(merged, [DAY], ACTIVITY_COLUMNS).withColumn(
            "day_touched", F.lit(True)
        ),
        affected_days,
    )
