"""Tests for atomic writes and read/write round trips of tables and files."""

from __future__ import annotations

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from sessionlift.schema import EXPORT_HEADER
from sessionlift.sources import csv_files
from sessionlift.sources.inputs import SchemaError, read_input
from sessionlift.sources.shards import read_sharded, write_sharded
from sessionlift.storage import scratch
from sessionlift.storage.tables import KeyedTable, PartitionedTable, Table
from tests.awkward_data import to_csv_line
from tests.support import column, collect_as_dict, session


def create_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value long")


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.write(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.write(
            spark.range(100).select(
                F.when(F.col("id") == 99, F.raise_error("stopped")).otherwise(1)
            )
        )
    assert column(table.read(), "id") == [0, 1, 2]


def test_uncommitted_write_is_not_visible(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    spark.range(3).write.parquet(f"{table.path}/{table.begin()}")
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_overwrite_retains_files_and_reports_obsolete_folders(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    table = Table(spark, str(tmp_path))
    previous_df = table.write(spark.range(3))
    previous_folders = table.folders()
    assert column(table.write(previous_df.filter("id > 0")), "id") == [1, 2]
    assert previous_df.count() == 3
    assert (tmp_path / "notes.txt").exists()
    assert table.obsolete_folders() == previous_folders


def test_version_resolves_to_latest_commit(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for version in range(1, 20):
        table.commit(table.begin(), {"number": version})
        assert table.version() == table.notes()["number"] == version


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    first_folder = table.begin()
    second_folder = table.begin()
    table.commit(first_folder, {})
    with pytest.raises(FileExistsError):
        table.commit(second_folder, {})


def test_upserts_replace_entire_rows_and_trigger_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_layers=3)
    expected = {}
    for updates in [
        {"a": 1, "b": 2, None: 3},
        {"a": None, "c": 4},
        {"c": 5, None: 6},
        {"d": 7},
    ]:
        table.upsert(
            create_key_value_df(spark, *updates.items()), {"batch": len(expected)}
        )
        expected |= updates
        assert table.read().count() == len(expected)
        assert collect_as_dict(table.read(), "key", "value") == expected
    assert len(table.folders()) == 1
    assert table.notes()["batch"] == 4


def test_small_upserts_are_compacted_without_rewriting_base_layer(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_layers=2)
    table.upsert(spark.range(50_000).withColumn("batch", F.lit(0)))
    [base_folder] = table.folders()
    for batch in (1, 2, 3):
        table.upsert(
            spark.range(batch, batch + 2, 1, 1).withColumn("batch", F.lit(batch)),
            {"batch": batch},
        )
    assert (table.folders()[:-1], table.notes()["batch"], table.read().count()) == (
        [base_folder],
        3,
        50_000,
    )
    assert collect_as_dict(table.read().filter("batch > 0"), "id", "batch") == {
        1: 1,
        2: 2,
        3: 3,
        4: 3,
    }


def test_replace_partitions_overwrites_and_drops_only_affected_partitions(
    spark, tmp_path
):
    table = PartitionedTable(spark, str(tmp_path), "key")
    table.write(create_key_value_df(spark, ("01", 1), ("1", 2), ("", 3), ("../x", 4)))
    original_folders = set(table.folders())
    table.replace_partitions(
        create_key_value_df(spark, ("1", 5), ("2", 6)),
        table.partitions_of(create_key_value_df(spark, ("../x", 0))),
    )
    assert collect_as_dict(table.read(), "key", "value") == {
        "01": 1,
        "1": 5,
        "": 3,
        "2": 6,
    }
    assert len(original_folders & set(table.folders())) == 2


@pytest.mark.parametrize(("rows", "sizes"), [(11, [3, 3, 3, 2]), (2, [1, 1]), (0, [])])
def test_checkpoint_overwrite_with_fewer_shards_leaves_no_stale_shards(
    spark, tmp_path, rows, sizes
):
    write_sharded(spark.range(100, 140), str(tmp_path), 12, ["id"])
    write_sharded(spark.range(rows), str(tmp_path), 4, ["id"])
    shards = column(read_sharded(spark, str(tmp_path)), "shard")
    assert shards == [shard for shard, size in enumerate(sizes) for _ in range(size)]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    fragments = ["", "007", " ", '"', ",", "\\", "\n", "\r", "\0", "#", "é", "﻿"]
    texts = [a + b + c for a in fragments for b in fragments for c in fragments]
    rows = [(text, str(n), text) for n, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "first string, id string, last string")
    csv_files.write_csv(df, str(tmp_path), quote_all=True)
    actual_df = csv_files.scan_csv_as_strings(spark, str(tmp_path), df.columns)
    assert collect_as_dict(actual_df, "id", "first", "last") == {
        str(n): (text or None,) * 2 for n, text in enumerate(texts)
    }


def test_csv_header_mismatch_raises(spark, tmp_path):
    csv_files.write_csv(create_key_value_df(spark, ("a", 1)), str(tmp_path))
    with pytest.raises(Exception, match="header"):
        csv_files.scan_csv_as_strings(spark, str(tmp_path), ["value", "key"]).collect()


def test_submission_includes_header_and_preserves_string_ids(spark, tmp_path):
    df = spark.createDataFrame(
        [("007", 1.5)], "full_visitor_id string, predicted_log_revenue double"
    )
    csv_files.write_submission(df.coalesce(1), str(tmp_path))
    assert [file.read_text() for file in tmp_path.glob("*/*.csv")] == [
        "fullVisitorId,PredictedLogRevenue\n007,1.5\n"
    ]
    assert csv_files.scan_submission(spark, str(tmp_path)).collect() == df.collect()


def test_export_row_ids_follow_file_order(spark, tmp_path):
    for filename, start_times in {"b.csv": range(3, 400), "a.csv": range(3)}.items():
        lines = [
            ",".join(EXPORT_HEADER).encode(),
            *(
                to_csv_line(session("007", start_time, city='a"b'))
                for start_time in start_times
            ),
        ]
        (tmp_path / filename).write_bytes(b"\r\n".join(lines))
    sessions_df = csv_files.scan_sessions_csv(spark, str(tmp_path), EXPORT_HEADER)
    assert collect_as_dict(sessions_df, "row_id", "visit_start_time") == {
        n: n for n in range(400)
    }
    assert collect_as_dict(sessions_df, "full_visitor_id", "geo_network") == {
        "007": '{"city": "a\\"b"}'
    }


def test_read_input_validates_schema(spark, tmp_path):
    spark.range(1).selectExpr("id AS full_visitor_id").write.parquet(
        str(tmp_path / "visitor_template.parquet")
    )
    with pytest.raises(
        SchemaError,
        match="full_visitor_id should be string but is bigint; .* is missing",
    ):
        read_input(spark, str(tmp_path), "visitor_template")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_writes_temporarily_cap_codegen_method_size_at_jit_limit(
    spark, tmp_path, monkeypatch
):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    observed_limits = []
    original_parquet = DataFrameWriter.parquet
    original_limit = spark.conf.get(config_key)

    def parquet_spy(writer, path):
        observed_limits.append(spark.conf.get(config_key))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    assert (
        Table(spark, str(tmp_path)).write(scratch.materialize(spark.range(3))).count()
        == 3
    )
    assert observed_limits == ["8000", "8000"]
    assert spark.conf.get(config_key) == original_limit


def test_write_partitioned_by_split_avoids_sort(spark, tmp_path):
    stored_df = Table(spark, str(tmp_path)).write(
        spark.range(99).selectExpr("id", "id % 3 = 0 AS is_test"), ["is_test"]
    )
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    physical_plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in physical_plan and "Sort" not in physical_plan
    assert collect_as_dict(stored_df, "id", "is_test") == {
        n: n % 3 == 0 for n in range(99)
    }
