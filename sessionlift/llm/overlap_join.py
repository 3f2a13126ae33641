"""An exact, size-aware set similarity join (Deng, Tao and Li, "Overlap Set Similarity Joins", SIGMOD 2018).

With elements sorted by ascending frequency, two similar sets share at least two prefix elements. Light sets (those with
a short prefix) enumerate the two-element subsets of their prefix and join on them. Heavy sets scan the posting lists of
their prefix and count matches. The light/heavy boundary minimizes estimated cost, and every candidate is verified
exactly.

A large cluster of near-duplicates would generate a quadratic number of candidate pairs. To avoid this, each long
posting list has a leader, and each set is first compared with its best leader. Sets that match the same leader are
already connected, so they are never paired. Only posting lists that still span multiple groups are joined, so the
boundary is chosen from the remaining work.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlift.llm.steps import skew_join_aggregate, assign_tile_ids
from sessionlift.storage.scratch import materialize

_MIN_PREFIX_OVERLAP = 2
_LONG_POSTING_LIST_THRESHOLD = 8
_SETS_PER_TILE = 2048
# Relative cost: each subset is a row to count, shuffle and sort, whereas a scan step is one comparison within a join.
_SCAN_STEPS_PER_SUBSET = 16


def _build_prefix_postings(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return a posting for each prefix element that also occurs in another set.

    ``reach`` is an upper bound on the overlap if the element is one of the first two that a pair shares. ``oddity`` is
    the fraction of the set's elements that are not in a long posting list.
    """
    postings = sets.select("node", "size", F.explode("elements").alias("element"))
    shared_elements = (
        postings.groupBy("element")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy("holders", "element")
    set_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = skew_join_aggregate(postings, shared_elements, "element").withColumns(
        {
            "rank": F.row_number().over(frequency_window),
            "shared": F.count("*").over(set_window),
            "oddity": 1
            - F.count_if(F.col("holders") > _LONG_POSTING_LIST_THRESHOLD).over(
                set_window
            )
            / F.col("size"),
        }
    )
    max_overlap = (
        F.col("shared") - F.col("rank") + F.least("rank", F.lit(_MIN_PREFIX_OVERLAP))
    )
    prefixes = ranked.select(
        "node",
        "size",
        "oddity",
        "element",
        "holders",
        "rank",
        max_overlap.alias("reach"),
    )
    return prefixes.filter(100 * F.col("reach") >= min_percent * F.col("size"))


def _can_meet_threshold(
    overlap: Column, total_size: Column, min_percent: int
) -> Column:
    """Check whether ``overlap`` meets the Jaccard threshold for two sets whose sizes sum to ``total_size``."""
    return (100 + min_percent) * overlap >= min_percent * total_size


def _build_prefixes(postings: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's ``prefix`` and best leader, pruning posting lists where even the smallest set cannot match."""
    leader = F.min(
        F.when(
            F.col("holders") > _LONG_POSTING_LIST_THRESHOLD, F.struct("oddity", "node")
        )
    ).alias("leading")
    list_stats = postings.groupBy("element").agg(
        F.count("*").alias("length"), F.min("size").alias("smallest"), leader
    )
    entries = skew_join_aggregate(
        postings, list_stats.filter(F.col("length") > 1), "element"
    )
    filtered = entries.filter(
        _can_meet_threshold(
            F.col("reach"), F.col("size") + F.col("smallest"), min_percent
        )
    )
    prefix = F.collect_list(F.struct("rank", "element", "reach")).alias("prefix")
    prefixes = filtered.groupBy("node", "size").agg(
        prefix, F.min("leading")["node"].alias("best_leader")
    )
    return prefixes.filter(F.size("prefix") >= _MIN_PREFIX_OVERLAP)


def _filter_multi_group_postings(postings: DataFrame, key: str) -> DataFrame:
    """Keep the posting lists that span multiple groups, adding each list's ``length`` and number of ``probes``.

    ``waits`` flags a list's largest group. Its sets do not probe the list, so they are never compared with each other.
    """
    group_counts = postings.groupBy(key, "group").count().groupBy(key)
    totals = group_counts.agg(
        F.sum("count").alias("length"),
        F.max(F.struct("count", "group")).alias("largest"),
    )
    totals = totals.withColumn(
        "probes", F.col("length") - F.col("largest.count")
    ).filter(F.col("probes") > 0)
    return skew_join_aggregate(postings, totals, key).withColumn(
        "waits", F.col("group") == F.col("largest.group")
    )


def _build_multi_group_prefixes(members: DataFrame) -> DataFrame:
    """Return each set's sorted ``prefix``, restricted to multi-group posting lists, and its ``scan_cost``.

    The cost of each comparison is split evenly between the two sets.
    """
    postings = _filter_multi_group_postings(
        members.select("node", "size", "group", F.inline("prefix")), "element"
    )
    prefix = F.sort_array(
        F.collect_list(
            F.struct("rank", "element", "reach", "length", "probes", "waits")
        )
    )
    scan_cost = F.sum(
        F.when(F.col("waits"), F.col("probes")).otherwise(F.col("length")) / 2
    )
    prefixes = postings.groupBy("node", "size", "group").agg(
        prefix.alias("prefix"), scan_cost.alias("scan_cost")
    )
    return prefixes.filter(F.size("prefix") >= _MIN_PREFIX_OVERLAP)


def choose_size_boundary(
    lengths: np.ndarray, set_counts: np.ndarray, scan_costs: np.ndarray
) -> int:
    """Choose the maximum prefix length of a light set, given the set count and total scan cost per prefix length."""
    order = np.argsort(lengths)
    subset_costs = (
        set_counts
        * (lengths * (lengths - 1.0) / 2)
        * (_SCAN_STEPS_PER_SUBSET + lengths)
    )
    extra_costs = np.cumsum((subset_costs - scan_costs)[order])
    return int(np.append(0, lengths[order])[np.append(0, extra_costs).argmin()])


def _estimate_size_boundary(prefixes: DataFrame) -> int:
    length_stats = prefixes.groupBy(F.size("prefix")).agg(
        F.count("*"), F.sum("scan_cost")
    )
    return choose_size_boundary(
        *(column.to_numpy() for column in length_stats.toArrow().columns)
    )


def _join_posting_lists(
    probes: DataFrame, postings: DataFrame, keys: Sequence[str], min_percent: int
) -> DataFrame:
    """Join on ``keys``, returning posting pairs ``a`` and ``b`` from different groups that may meet the threshold.

    Long posting lists are split into tiles so that skewed keys can be spread across tasks.
    """
    block_counts = (
        F.ceil(F.col(name) / _SETS_PER_TILE) for name in ("probes", "length")
    )
    probe_tile, posting_tile = (
        F.explode(tiles).alias("tile")
        for tiles in assign_tile_ids(F.xxhash64("node"), *block_counts)
    )
    fields = F.struct(
        *(
            name
            for name in postings.columns
            if name not in (*keys, "rank", "length", "probes", "largest")
        )
    )
    probe_side = probes.filter(~F.col("waits")).select(
        *keys, probe_tile, fields.alias("a")
    )
    joined = probe_side.join(
        postings.select(*keys, posting_tile, fields.alias("b")), [*keys, "tile"]
    )
    a, b = F.col("a"), F.col("b")
    is_new_pair = (a["group"] != b["group"]) & (b["waits"] | (a["node"] < b["node"]))
    return joined.filter(
        is_new_pair
        & _can_meet_threshold(
            F.least(a["reach"], b["reach"]), a["size"] + b["size"], min_percent
        )
    )


def _ordered_pair_columns() -> tuple[Column, Column]:
    return F.least("a.node", "b.node").alias("node"), F.greatest(
        "a.node", "b.node"
    ).alias("partner")


def _find_light_pairs(prefixes: DataFrame, min_percent: int) -> DataFrame:
    """Find pairs of light sets whose prefixes share a two-element subset, emitting each for its first subset only."""
    elements = F.col("prefix.element")
    first_idx = F.col("first")
    second_idx = F.col("second")
    light_sets = prefixes.filter(~F.col("heavy"))
    exploded = light_sets.withColumn(
        "second", F.explode(F.sequence(F.lit(1), F.size("prefix") - 1))
    )
    subsets = exploded.withColumn(
        "first", F.explode(F.sequence(F.lit(0), second_idx - 1))
    ).select(
        "node",
        "size",
        "group",
        F.xxhash64(elements[first_idx], elements[second_idx]).alias("subset"),
        F.col("prefix.reach")[second_idx].alias("reach"),
        F.array_remove(F.slice(elements, 1, second_idx), elements[first_idx]).alias(
            "skipped"
        ),
    )
    subsets = materialize(_filter_multi_group_postings(subsets, "subset"))
    matches = _join_posting_lists(subsets, subsets, ["subset"], min_percent)
    return matches.filter(~F.arrays_overlap("a.skipped", "b.skipped")).select(
        *_ordered_pair_columns()
    )


def _find_heavy_pairs(prefixes: DataFrame, min_percent: int) -> DataFrame:
    """Find pairs that include a heavy set and share at least two posting lists. Light sets probe only heavy sets."""
    postings = prefixes.select("node", "size", "group", "heavy", F.inline("prefix"))
    heavy_flags = F.when(F.col("heavy"), F.lit([True, False])).otherwise(F.lit([True]))
    matches = _join_posting_lists(
        postings.withColumn("heavy", F.explode(heavy_flags)),
        postings,
        ["element", "heavy"],
        min_percent,
    )
    return (
        matches.groupBy(*_ordered_pair_columns())
        .count()
        .filter(F.col("count") >= _MIN_PREFIX_OVERLAP)
        .drop("count")
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    partners = sets.select(
        *(
            F.col(name).alias(f"partner_{name}")
            for name in ("node", "name", "size", "elements")
        )
    )
    joined = pairs.join(sets, "node").join(
        partners, F.col("partner") == F.col("partner_node")
    )
    overlap = F.size(F.array_intersect("elements", "partner_elements")).cast("long")
    is_similar = _can_meet_threshold(
        overlap, F.col("size") + F.col("partner_size"), min_percent
    )
    return joined.filter(is_similar).select("node", "partner", "name", "partner_name")


def _assign_initial_groups(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's prefix and ``group``: its best leader (``partner``) if they are similar, else its own node."""
    prefixes = materialize(
        _build_prefixes(
            materialize(_build_prefix_postings(sets, min_percent)), min_percent
        )
    )
    leader_pairs = prefixes.select(
        "node", F.col("best_leader").alias("partner")
    ).filter(F.col("node") != F.col("partner"))
    members = prefixes.join(
        _verify_pairs(leader_pairs, sets, min_percent), "node", "left"
    )
    return materialize(members.withColumn("group", F.coalesce("partner", "node")))


def _generate_candidate_pairs(
    members: DataFrame, min_percent: int, boundary: int | None
) -> DataFrame:
    """Return each potentially similar pair of sets from different groups exactly once."""
    prefixes = materialize(_build_multi_group_prefixes(members))
    boundary = _estimate_size_boundary(prefixes) if boundary is None else boundary
    prefixes = prefixes.withColumn("heavy", F.size("prefix") > boundary)
    heavy_pairs = _find_heavy_pairs(prefixes, min_percent)
    return (
        heavy_pairs
        if boundary < _MIN_PREFIX_OVERLAP
        else heavy_pairs.unionByName(_find_light_pairs(prefixes, min_percent))
    )


def find_spanning_edges(
    sets: DataFrame, min_percent: int, boundary: int | None = None
) -> DataFrame:
    """Return edges (``name``, ``partner_name``) with a Jaccard similarity of at least ``min_percent`` (must be > 50).

    The edges produce the same connected components as the full set of similar pairs. ``sets`` must be a materialized
    table of distinct sets with a unique long ``node``, a ``name`` of any type, a long ``size`` and an ``elements``
    array of longs. ``boundary`` overrides the maximum prefix length of a light set and affects only performance.
    """
    members = _assign_initial_groups(sets, min_percent)
    leader_edges = members.filter(F.col("partner").isNotNull()).select(
        "name", "partner_name"
    )
    verified_pairs = _verify_pairs(
        _generate_candidate_pairs(members, min_percent, boundary), sets, min_percent
    )
    return verified_pairs.select("name", "partner_name").unionByName(leader_edges)
