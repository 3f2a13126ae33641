"""Tests that only rare categories are shuffled when a dictionary is too large to broadcast."""

from __future__ import annotations

from sessionlift.operators import dictionary
from sessionlift.operators.joins import BROADCAST_BYTES_CONF
from sessionlift.session import using_settings
from sessionlift.storage.scratch import bucketed


def test_frequent_categories_skip_shuffle_even_when_smaller_than_a_partition(
    spark, monkeypatch
):
    entries_df = spark.range(10_000).selectExpr(
        "'host' AS feature", "string(id) AS category", "2 * id AS code"
    )
    df = spark.range(4000).selectExpr("id", "IF(id < 3000, id % 100, id) AS host")
    tail_dfs = []
    monkeypatch.setattr(
        dictionary,
        "bucketed",
        lambda *args: tail_dfs.append(bucketed(*args)) or tail_dfs[-1],
    )
    with using_settings(spark, {BROADCAST_BYTES_CONF: str(2**18)}):
        encoded_df = dictionary.CategoryDictionary(entries_df, "code").apply(
            df, ["host"], "code_", ["id"]
        )
    assert (
        encoded_df.filter("code_host = 2 * host").count() == encoded_df.count() == 4000
    )
    assert [tail_df.count() for tail_df in tail_dfs] == [1000]
