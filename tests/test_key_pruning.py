"""Batch reads of a keyed table prune unrelated buckets and filter out non-matching keys before shuffling."""

from __future__ import annotations

from pyspark.sql import functions as F

from sessionlift.operators.bloom import build_bloom_filter
from sessionlift.operators.joins import (
    BROADCAST_BYTES_CONF,
    filter_by_keys,
    build_key_prefilter,
    read_matching,
)
from sessionlift.session import using_settings
from sessionlift.storage.tables import KeyedTable, all_rows
from tests.support import get_physical_plan


def sessions(spark, count, version):
    return spark.range(count).selectExpr(
        "string(nullif(id % 2000, 7)) AS visitor", "id", f"{version} AS version"
    )


def count_scanned_rows(df):
    """Return the number of rows read by the Parquet scans of an already collected DataFrame."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(n)
        for n in range(leaves.size())
        if leaves.apply(n).nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_small_batch_prunes_buckets_in_every_layer(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        ["visitor", "id"],
        3,
        bucket_keys=["visitor"],
        bucket_bytes=6000,
    )
    for version, count in enumerate([40_000, 6000, 10]):
        table.upsert(sessions(spark, count, version).coalesce(1))
    batch_df = sessions(spark, 9, 0).filter("id >= 7")
    expected = {
        (n, 2 if n < 10 else 1 if n < 6000 else 0)
        for n in range(40_000)
        if n % 2000 in (7, 8)
    }
    with using_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = read_matching(table, batch_df, ["visitor"]).select("id", "version")
        assert sorted(matched_df.collect()) == sorted(expected)
        assert count_scanned_rows(matched_df) < 15_000

    default_layout_table = KeyedTable(spark, str(tmp_path), ["visitor", "id"])
    assert sorted(
        read_matching(default_layout_table, batch_df, ["visitor", "id"])
        .select("id")
        .collect()
    ) == [(7,), (8,)]

    table.upsert(sessions(spark, 30_000, 3))
    assert len(table.folders()) == 1 and not list(tmp_path.glob("draft*"))
    assert (
        read_matching(table, batch_df, ["visitor"]).filter("version = 3").count() == 30
    )
    assert read_matching(table, batch_df.limit(0), ["visitor"]).count() == 0


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(20_000).selectExpr(
        "int(nullif(id * 7, 0)) AS number", "string(id % 3) AS text"
    )
    df = spark.range(140_000).selectExpr(
        "id", "nullif(id, 0) AS number", "string(id div 7 % 3) AS text"
    )
    for max_bytes, max_fpp in ((2**20, 0.01), (15_000, 0.2)):
        filtered_df = build_bloom_filter(keys_df, ["number", "text"], max_bytes)(df)
        counts_by_match = dict(
            filtered_df.groupBy(F.col("id") % 7 == 0).count().collect()
        )
        assert (
            counts_by_match[True] == 20_000
            and counts_by_match[False] < max_fpp * 120_000
        )
        assert "Exchange hash" not in get_physical_plan(filtered_df)
    assert build_bloom_filter(keys_df, ["number", "text"], 1000) is all_rows


def test_prefilter_applies_when_keys_exceed_broadcast_limit(spark):
    keys_df = spark.range(0, 50_000, 10)
    df = spark.range(50_000)
    with using_settings(spark, {BROADCAST_BYTES_CONF: "20000"}):
        assert 5000 <= build_key_prefilter(keys_df, ["id"])(df).count() < 5500
        assert filter_by_keys(df, keys_df, ["id"]).agg(
            F.count("*"), F.max(F.col("id") % 10)
        ).first() == (5000, 0)
