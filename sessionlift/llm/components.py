"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlift.storage.scratch import materialize


def _canonical_edges(pairs: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Return distinct edges directed from the larger id to the smaller, without self-loops."""
    endpoints = F.greatest(src, dst).alias("member"), F.least(src, dst).alias("target")
    return materialize(pairs.filter(src != dst).select(*endpoints).distinct())


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``member`` of a two-column edge list to its ``root``, the smallest id in its component.

    Roots have no row of their own. Each iteration hooks a member's neighbours to its smallest neighbour and applies one
    step of pointer jumping, which halves the length of a chain. Iteration stops when every component is a star.
    High-degree ids are pre-aggregated, and the join inputs are materialized so that Spark can split skewed keys.
    """
    edges = _canonical_edges(pairs, pairs[0], pairs[1])
    while True:
        targets = edges.select(F.col("target").alias("member"))
        edges_by_member = edges.unionByName(targets, allowMissingColumns=True).groupBy(
            "member"
        )
        parents = edges_by_member.agg(
            F.min("target").alias("root"), F.count("*").alias("degree")
        )
        parents = materialize(parents.filter(F.col("root").isNotNull()))
        if not parents.filter(F.col("degree") > 1).count():
            return parents.select("member", "root")
        target_parents = parents.select(
            F.col("member").alias("target"), F.col("root").alias("onward")
        )
        edges_with_parents = edges.join(parents, "member").join(
            target_parents, "target", "left"
        )
        new_src = F.when(F.col("target") == F.col("root"), F.col("member")).otherwise(
            F.col("root")
        )
        edges = _canonical_edges(
            edges_with_parents, new_src, F.coalesce("onward", "target")
        )
