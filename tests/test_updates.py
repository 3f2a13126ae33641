"""Incremental feed updates modify only the affected data and are idempotent."""

from __future__ import annotations

from datetime import datetime

import pytest

from sessionlift.operators import incremental
from sessionlift.plans import updates
from sessionlift.schema import DAY, SESSION_KEY
from sessionlift.storage.scratch import create_small_df
from sessionlift.storage.tables import KeyedTable, PartitionedTable, VersionedFolder
from tests.support import collect_as_dict, add_row_numbers, session, write_inputs

EXPORT_ROWS = add_row_numbers(
    [
        session("moved", 1, visit_date="1", hits="9", transaction_revenue="5"),
        session("moved", 2, visit_date="2", hits="1"),
        session("untouched", 3, visit_date="3", hits="4"),
    ]
)


def make_delivery_row(day, **overrides):
    return session(
        "moved",
        1,
        delivery_id=10 - day,
        received_at=datetime(2023, 1, day),
        **overrides,
    )


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a job on the export and the given feed rows, reusing one output directory."""
    output_dir = tmp_path_factory.mktemp("output")

    def run_job(job, *feed_rows):
        data_dir = write_inputs(
            tmp_path_factory.mktemp("data"),
            sessions_train=EXPORT_ROWS,
            session_feed=feed_rows,
        )
        return job(spark, str(data_dir), str(output_dir))

    run_job.output = output_dir
    return run_job


def test_duplicate_and_stale_deliveries_create_no_commit(spark, run):
    run(updates.merge_session_feed, make_delivery_row(5, hits="3"))
    table = KeyedTable(spark, f"{run.output}/current_sessions", SESSION_KEY)
    version = table.version()
    merged_df = run(
        updates.merge_session_feed,
        make_delivery_row(5, hits="3"),
        make_delivery_row(4, hits="7"),
    )
    assert table.version() == version
    rows_by_start_time = collect_as_dict(
        merged_df,
        "visit_start_time",
        "outcome",
        "row_id",
        "hits",
        "transaction_revenue",
    )
    assert rows_by_start_time[1] == ("updated", 0, 3, None)


def test_failed_merge_preserves_previous_version(spark, run, monkeypatch):
    rows_before = sorted(run(updates.merge_session_feed).collect())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedFolder, "commit", lambda *_: 1 / 0)
        run(updates.merge_session_feed, make_delivery_row(5, hits="3"))
    assert sorted(run(updates.merge_session_feed).collect()) == rows_before


def test_correction_lowers_max_and_rewrites_only_affected_visitor(spark, run):
    for _ in range(2):
        visitors_df = run(
            updates.refresh_visitor_rollup, make_delivery_row(5, hits="3")
        )
        actual = collect_as_dict(
            visitors_df,
            "full_visitor_id",
            "sessions",
            "hits_max",
            "transaction_revenue_sum",
            "refreshed",
        )
        assert actual == {"moved": (2, 3, 0, True), "untouched": (1, 4, 0, False)}
    latest_folder = VersionedFolder(spark, f"{run.output}/visitor_totals").folders()[-1]
    assert spark.read.parquet(latest_folder).count() == 1


def test_refresh_drops_empty_partition_and_keeps_unaffected_partitions(spark, run):
    run(updates.refresh_daily_shares)
    table = PartitionedTable(spark, f"{run.output}/daily_shares", DAY)
    folders_before = table.folders()
    shares_df = run(
        updates.refresh_daily_shares, make_delivery_row(5, visit_date="2", hits="3")
    )
    folders_after = table.folders()
    assert collect_as_dict(
        shares_df, "visit_start_time", DAY, "share_hits", "day_touched"
    ) == {
        1: ("2", 0.75, True),
        2: ("2", 0.25, True),
        3: ("3", 1.0, False),
    }
    assert (len(folders_after), set(folders_before) & set(folders_after)) == (
        2,
        {folders_before[2]},
    )
    run(updates.refresh_daily_shares, make_delivery_row(5, visit_date="2", hits="3"))
    assert table.folders() == folders_after


def test_moving_session_between_days_scans_only_affected_partitions(run, monkeypatch):
    run(updates.refresh_daily_shares, make_delivery_row(5, visit_date="2", hits="3"))
    scanned_days = set()
    original_scan = PartitionedTable._scan

    def spy_scan(table, parts, schema):
        scanned_days.update(part.rpartition("=")[2] for part in parts)
        return original_scan(table, parts, schema)

    def refresh_with_spy(*args, original_refresh=incremental.refresh_shares):
        with monkeypatch.context() as patch:
            patch.setattr(PartitionedTable, "_scan", spy_scan)
            original_refresh(*args)

    monkeypatch.setattr(incremental, "refresh_shares", refresh_with_spy)
    for delivery in (
        make_delivery_row(7, visit_date="4", hits="2"),
        make_delivery_row(6, visit_date="3", hits="8"),
    ):
        shares = collect_as_dict(
            run(updates.refresh_daily_shares, delivery),
            "visit_start_time",
            DAY,
            "daily_hits",
        )
        assert shares == {1: ("4", 2), 2: ("2", 1), 3: ("3", 4)}
    assert scanned_days == {"2", "4"}


def test_session_locations_sync_after_multiple_commits_and_table_overwrite(
    spark, tmp_path
):
    shares = PartitionedTable(spark, f"{tmp_path}/shares", DAY)
    locations = KeyedTable(spark, f"{tmp_path}/locations", SESSION_KEY)

    def create_sessions_df(*rows):
        df = create_small_df(
            spark, rows, f"visit_start_time long, {DAY} string, delivery_id long"
        )
        return df.selectExpr(
            "*", "'v' AS full_visitor_id", "CAST(NULL AS timestamp_ntz) AS received_at"
        )

    def sync_and_collect():
        incremental.sync_session_locations(locations, shares)
        return sorted(locations.read().select("visit_start_time", DAY).collect())

    shares.write(create_sessions_df((1, "1", None), (2, "2", None)))
    assert sync_and_collect() == [(1, "1"), (2, "2")]
    shares.replace_partitions(create_sessions_df((1, "3", 10)), ["1"])
    shares.replace_partitions(create_sessions_df((4, "4", 11)))
    assert sync_and_collect() == sync_and_collect() == [(1, "3"), (2, "2"), (4, "4")]
    assert locations.version() == 2
    shares.write(create_sessions_df((5, "2", None)))
    assert sync_and_collect() == [(5, "2")]
