"""Approximate maximum inner product search with a compact index (Sun, Wang, Qin, Zhang and Lin, "SRS", 2014).

An extra coordinate maps all vectors onto a sphere, where a larger inner product means a smaller distance. A Gaussian
(2-stable) random projection then reduces them to a few dimensions, so a projected squared distance is the true one
times a chi-square variable. Each query scans candidates within an expanding projected radius and scores them on the
original vectors. It terminates once any vector as close as its current k-th neighbour would already have been scanned,
with the given confidence.

The projected points are indexed by a single kd-tree. Its top levels partition the rows into cells, and each task builds
the lower levels from its own rows. A query searches its home cell first, then only the cells that the chi-square test
cannot prune.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlift.llm.arrays import to_list_array, run_start_mask
from sessionlift.llm.kd_tree import KdTree
from sessionlift.llm.shards import Columns
from sessionlift.llm.steps import stored_steps
from sessionlift.llm.vectors import (
    MAX_CELLS,
    to_padded_matrix,
    is_valid_vector,
    map_tiles,
    deduplicate_by_id,
)
from sessionlift.storage.scratch import materialize
from sessionlift.storage.tables import Table

_LEAF_ROWS = 128
_SAMPLE_ROWS_PER_CELL = 256
_MAX_SAMPLE_ROWS = 2**20
_QUERIES_PER_TILE = 4096
_PAIRS_AT_ONCE = 512
_ROUTES_AT_ONCE = 2**20
# The squared search radius starts at a fraction of the extent of the query's leaf and doubles on each iteration.
_SHELL_GROWTH, _FIRST_SHELL_SHARE = 2, 1 / 8
# Added to squared radii so that floating-point error never excludes a row at distance 0.
_TOLERANCE = 1e-10
_SEARCH_RESULT_SCHEMA = "query_id long, ids array<long>, score double"


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the inverse CDF of the chi-square distribution by bisection."""

    def cdf(value: float) -> float:
        powers = degrees / 2 + np.arange(int(2 * value) + 100)
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 10.0 * degrees + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class RandomProjection(NamedTuple):
    """A Gaussian projection ``matrix`` with ``width + 1`` rows, and the largest vector norm as ``radius``."""

    matrix: np.ndarray
    radius: float

    @property
    def width(self) -> int:
        """The dimensionality of the input vectors."""
        return len(self.matrix) - 1

    def of_rows(self, vectors: np.ndarray) -> np.ndarray:
        """Scale indexed vectors into the unit ball, add a coordinate to give them unit norm, and project them."""
        scaled = vectors / self.radius
        extra_coord = np.sqrt(
            np.maximum(1 - np.square(scaled).sum(axis=1, keepdims=True), 0)
        )
        return scaled @ self.matrix[:-1] + extra_coord * self.matrix[-1]

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize and project queries. Their extra coordinate is zero, so it does not affect inner products."""
        return vectors / _safe_norms(vectors)[:, None] @ self.matrix[:-1]

    def reach(
        self, queries: np.ndarray, scores: np.ndarray, quantile: float
    ) -> np.ndarray:
        """Return the squared projected distance beyond which the chi-square test rules out improving on each score."""
        return (
            quantile
            * np.maximum(2 - 2 * scores / (self.radius * _safe_norms(queries)), 0)
            + _TOLERANCE
        )


def _safe_norms(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    return np.where(norms > 0, norms, 1)


class SearchResult(NamedTuple):
    """Each query's top ``rows`` and their ``scores`` (padded with -inf), and the total number of pairs ``verified``."""

    rows: np.ndarray
    scores: np.ndarray
    verified: int


def _iter_pairs_in_distance_range(
    tree: KdTree,
    leaf_rows: list[np.ndarray],
    points: np.ndarray,
    probes: np.ndarray,
    min_sq_dist: np.ndarray,
    max_sq_dist: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per leaf, the probe and point indices of pairs with squared distance in ``(min_sq_dist, max_sq_dist]``."""
    probe_idx, leaves = tree.leaves_within(probes, max_sq_dist)
    leaf_order = np.argsort(leaves, kind="stable")
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(leaves[leaf_order])), len(leaves)]
    ):
        left_idx = probe_idx[leaf_order[start:end]]
        right_idx = leaf_rows[leaves[leaf_order[start]]]
        left, right = probes[left_idx], points[right_idx]
        sq_dist = (
            np.square(left).sum(axis=1)[:, None]
            - 2 * left @ right.T
            + np.square(right).sum(axis=1)
        )
        i, j = np.nonzero(
            (min_sq_dist[left_idx, None] < sq_dist)
            & (sq_dist <= max_sq_dist[left_idx, None])
        )
        yield left_idx[i], right_idx[j]


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each (query, row) pair, in chunks small enough to fit in the CPU cache."""
    scores = np.empty(len(query_idx))
    for chunk in (
        slice(start, start + _PAIRS_AT_ONCE)
        for start in range(0, len(query_idx), _PAIRS_AT_ONCE)
    ):
        scores[chunk] = np.vecdot(
            queries.take(query_idx[chunk], axis=0), vectors.take(row_idx[chunk], axis=0)
        )
    return scores


def search_block(
    queries: np.ndarray,
    min_scores: np.ndarray,
    vectors: np.ndarray,
    projection: RandomProjection,
    wanted: int,
    quantile: float,
) -> SearchResult:
    """Find each query's top ``wanted`` vectors, ignoring scores below ``min_scores``. Ties go to the lower index."""
    points = projection.of_rows(vectors)
    probes = projection.of_queries(queries)
    tree, leaf_rows = KdTree.build(points, math.ceil(len(points) / _LEAF_ROWS))
    rows = np.zeros((len(queries), wanted), np.intp)
    scores = np.full((len(queries), wanted), -np.inf)
    n_verified = 0

    max_radii = tree.farthest(probes, 1) + _TOLERANCE
    searched_radii = np.full(len(queries), -np.inf)
    next_radii = (
        _FIRST_SHELL_SHARE * tree.farthest(probes, tree.leaves + tree.leaf_of(probes))
        + _TOLERANCE
    )
    while True:
        stop_radii = np.minimum(
            projection.reach(queries, np.maximum(scores[:, -1], min_scores), quantile),
            max_radii,
        )
        active = np.flatnonzero(searched_radii < stop_radii)
        if not len(active):
            return SearchResult(rows, scores, n_verified)
        radii = np.minimum(next_radii, stop_radii)[active]
        for probe_idx, row_idx in _iter_pairs_in_distance_range(
            tree, leaf_rows, points, probes[active], searched_radii[active], radii
        ):
            query_idx = active[probe_idx]
            pair_scores = _inner_products(queries, vectors, query_idx, row_idx)
            n_verified += len(pair_scores)
            hits = np.flatnonzero(
                pair_scores >= np.maximum(scores[:, -1], min_scores)[query_idx]
            )
            if len(hits):
                _merge_top_k(
                    rows, scores, query_idx[hits], row_idx[hits], pair_scores[hits]
                )
        searched_radii[active], next_radii = radii, _SHELL_GROWTH * next_radii


def _merge_top_k(
    rows: np.ndarray,
    scores: np.ndarray,
    query_idx: np.ndarray,
    row_idx: np.ndarray,
    pair_scores: np.ndarray,
) -> None:
    """Merge scored pairs into each query's top-k ``rows`` and ``scores`` in place. Pairs must be sorted by query."""
    updated_idx = query_idx[run_start_mask(query_idx)]
    k = rows.shape[1]
    all_query_idx = np.append(updated_idx.repeat(k), query_idx)
    row_idx = np.append(rows[updated_idx], row_idx)
    pair_scores = np.append(scores[updated_idx], pair_scores)
    order = np.lexsort((row_idx, -pair_scores, all_query_idx))
    top_k = order[
        np.flatnonzero(run_start_mask(all_query_idx[order]))[:, None] + np.arange(k)
    ]
    rows[updated_idx], scores[updated_idx] = row_idx[top_k], pair_scores[top_k]


@dataclass(frozen=True)
class ProjectedIndex:
    """A materialized table of distinct ``vectors`` with their ``ids`` and ``cell``, plus the kd-tree's top levels."""

    vectors: DataFrame
    projection: RandomProjection
    cells: KdTree
    cell_rows: int
    max_neighbours: int


def _prepare_search_vectors(df: DataFrame) -> DataFrame:
    nonzero_df = df.filter(is_valid_vector() & F.exists("embedding", lambda x: x != 0))
    return deduplicate_by_id(
        nonzero_df, vector=F.col("embedding").cast("array<double>")
    )


def _deduplicate_vectors(df: DataFrame, max_ids: int) -> DataFrame:
    """Return one row per vector with its smallest ``ids``. Spark applies the limit before shuffling a hot key."""
    id_rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    grouped = (
        _prepare_search_vectors(df)
        .withColumn("place", id_rank)
        .filter(F.col("place") <= max_ids)
        .groupBy("vector")
    )
    return grouped.agg(
        F.min("vec_id").alias("vec_id"),
        F.sort_array(F.collect_list("vec_id")).alias("ids"),
    )


def _project_vectors(projection: RandomProjection) -> Column:
    def project(vectors: pa.Array) -> pa.Array:
        points = projection.of_rows(to_padded_matrix(vectors, projection.width))
        return to_list_array(points.ravel(), np.full(len(points), points.shape[1]))

    return F.arrow_udf(project, "array<double>")("vector").alias("point")


def _build_partition_tree(
    vectors: DataFrame, count: int, projection: RandomProjection, n_cells: int
) -> KdTree:
    """Compute the cell boundaries from a bounded sample. Sampling affects only load balance and drops no rows."""
    dimensions = projection.matrix.shape[1]
    sample_size = min(_SAMPLE_ROWS_PER_CELL * n_cells, _MAX_SAMPLE_ROWS)
    points = np.zeros((0, dimensions))
    if n_cells > 1:
        sample_df = vectors.filter(
            F.pmod(F.xxhash64("vector"), F.lit(math.ceil(count / sample_size))) == 0
        )
        points = to_padded_matrix(
            sample_df.select(_project_vectors(projection)).toArrow()["point"],
            dimensions,
        )
    return KdTree.build(points if len(points) else np.zeros((1, dimensions)), n_cells)[
        0
    ]


def build_index(
    df: DataFrame,
    max_neighbours: int = 20,
    dimensions: int = 8,
    cell_rows: int = 8192,
    seed: int = 0,
) -> ProjectedIndex:
    """Index the ``embedding`` column in ``dimensions`` projected dimensions, for searches of up to ``max_neighbours``.

    Each cell holds about ``cell_rows`` distinct vectors. Cell boundaries are computed from a sample of at most about a
    million vectors. Duplicate vectors share one entry, which stores as many of their ids as a search can return.

    Rows with a null id or a zero or invalid vector are dropped, and the rest are deduplicated by id. Other columns are
    ignored. Empty input produces an index that returns no results.
    """
    if min(max_neighbours, dimensions, cell_rows) < 1:
        raise ValueError("max_neighbours, dimensions and cell_rows must be at least 1")
    with stored_steps(df.sparkSession) as persist_result:
        # Keep one extra id, since a query's own id is excluded from its results.
        vectors = materialize(_deduplicate_vectors(df, max_neighbours + 1))
        norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
        count, width, radius = vectors.agg(
            F.count("*"), F.max(F.size("vector")), F.max(norm)
        ).first()
        gaussian = np.random.default_rng(seed).standard_normal(
            ((width or 0) + 1, dimensions)
        )
        projection = RandomProjection(gaussian, radius or 1)
        tree = _build_partition_tree(
            vectors,
            count,
            projection,
            min(math.ceil(count / cell_rows) or 1, MAX_CELLS),
        )

        def assign_cells(points: pa.Array) -> pa.Array:
            return pa.array(
                tree.leaf_of(to_padded_matrix(points, dimensions)), pa.int32()
            )

        projected = vectors.select("*", _project_vectors(projection))
        indexed = persist_result(
            projected.withColumn("cell", F.arrow_udf(assign_cells, "int")("point"))
        )

    bounds = (
        F.array(*(agg_fn(F.col("point")[dim]) for dim in range(dimensions)))
        for agg_fn in (F.min, F.max)
    )
    lower = np.full((tree.leaves, dimensions), np.inf)
    upper = np.full((tree.leaves, dimensions), -np.inf)
    for cell, *bbox in indexed.groupBy("cell").agg(*bounds).collect():
        lower[cell], upper[cell] = bbox
    cells = tree.with_leaf_boxes(lower, upper)
    return ProjectedIndex(
        indexed.drop("point"), projection, cells, cell_rows, max_neighbours
    )


def save_index(index: ProjectedIndex, path: str) -> None:
    """Write an index as a new table version at ``path``, committing its vectors, projection and tree atomically."""
    metadata = {
        "matrix": index.projection.matrix.tolist(),
        "radius": index.projection.radius,
        "cells": [array.tolist() for array in index.cells],
        "cell_rows": index.cell_rows,
        "max_neighbours": index.max_neighbours,
    }
    Table(index.vectors.sparkSession, path).write(index.vectors, notes=metadata)


def load_index(spark: SparkSession, path: str) -> ProjectedIndex:
    """Load an index written by :func:`save_index`. It returns the same neighbours in any Spark application."""
    table = Table(spark, path)
    metadata = table.notes()
    projection = RandomProjection(np.array(metadata["matrix"]), metadata["radius"])
    cells = KdTree(*map(np.array, metadata["cells"]))
    return ProjectedIndex(
        table.read(),
        projection,
        cells,
        metadata["cell_rows"],
        metadata["max_neighbours"],
    )


def _route_queries(
    queries: DataFrame, index: ProjectedIndex, quantile: float, at_home: bool
) -> DataFrame:
    """Route each query to its home ``cell`` if ``at_home``, else to every other cell that may beat its ``floor``."""
    projection = index.projection
    broadcast_tree = queries.sparkSession.sparkContext.broadcast(tuple(index.cells))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = KdTree(*broadcast_tree.value)
        chunk_size = max(_ROUTES_AT_ONCE // (tree.leaves * (projection.width + 1)), 1)
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            vectors = to_padded_matrix(chunk["vector"], projection.width)
            probes = projection.of_queries(vectors)
            query_idx, cells = np.arange(len(chunk)), tree.leaf_of(probes)
            if not at_home:
                radii = projection.reach(vectors, chunk["floor"].to_numpy(), quantile)
                query_idx, nearby_cells = tree.leaves_within(probes, radii)
                query_idx, cells = (
                    values[nearby_cells != cells[query_idx]]
                    for values in (query_idx, nearby_cells)
                )
            yield chunk.take(query_idx).append_column(
                "cell", pa.array(cells, pa.int32())
            )

    return queries.mapInArrow(
        route, "vec_id long, vector array<double>, floor double, cell int"
    )


def _search_cells(
    queries: DataFrame,
    index: ProjectedIndex,
    wanted: int,
    quantile: float,
    at_home: bool,
) -> DataFrame:
    projection = index.projection

    def search_tile(query_tile: pa.Table, index_tile: pa.Table) -> Columns:
        index_tile = index_tile.sort_by("vec_id")
        query_matrix, index_matrix = (
            to_padded_matrix(tile["vector"], projection.width)
            for tile in (query_tile, index_tile)
        )
        result = search_block(
            query_matrix,
            query_tile["floor"].to_numpy(),
            index_matrix,
            projection,
            wanted,
            quantile,
        )
        is_match = result.scores > -np.inf
        return {
            "query_id": query_tile["vec_id"].to_numpy()[np.nonzero(is_match)[0]],
            "ids": pc.take(index_tile["ids"], result.rows[is_match]).combine_chunks(),
            "score": result.scores[is_match],
        }

    routed = materialize(_route_queries(queries, index, quantile, at_home))
    matches = map_tiles(
        routed,
        index.vectors,
        search_tile,
        _SEARCH_RESULT_SCHEMA,
        _QUERIES_PER_TILE,
        2 * index.cell_rows,
    )
    return matches.select("query_id", F.explode("ids").alias("vec_id"), "score").filter(
        "vec_id != query_id"
    )


def _ranked(matches: DataFrame, neighbours: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= neighbours
    )


def nearest_neighbours(
    index: ProjectedIndex,
    queries: DataFrame,
    neighbours: int = 20,
    confidence: float = 0.97,
) -> DataFrame:
    """Find each query's approximate top ``neighbours`` rows by inner product, or all rows if there are fewer.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``; ties go to the smaller id. Each true
    neighbour is found with probability at least ``confidence``, over the choice of the index's seed. The number of
    candidates scored per query is not capped: the closer its neighbours are relative to other rows, the earlier the
    search terminates.

    The row with the query's own ``vec_id`` is excluded. Queries are filtered and deduplicated like the input of
    :func:`build_index`, and there is no limit on their number.
    """
    if not (0 < neighbours <= index.max_neighbours and 0 < confidence < 1):
        raise ValueError(
            f"A search takes 1 to {index.max_neighbours} neighbours and a confidence between 0 and 1"
        )
    quantile = chi_square_quantile(confidence, index.projection.matrix.shape[1])
    with stored_steps(queries.sparkSession) as persist_result:
        query_df, neg_inf = materialize(_prepare_search_vectors(queries)), F.lit(
            -math.inf
        )
        matches = _search_cells(
            query_df.withColumn("floor", neg_inf),
            index,
            neighbours + 1,
            quantile,
            at_home=True,
        )
        if index.cells.leaves > 1:
            home_top_k = materialize(_ranked(matches, neighbours))
            kth_scores = home_top_k.filter(F.col("rank") == neighbours).select(
                F.col("query_id").alias("vec_id"), "score"
            )
            min_score = F.coalesce("score", neg_inf).alias("floor")
            query_df = query_df.join(kth_scores, "vec_id", "left").select(
                "vec_id", "vector", min_score
            )
            matches = home_top_k.drop("rank").union(
                _search_cells(query_df, index, neighbours + 1, quantile, at_home=False)
            )
        return persist_result(_ranked(matches, neighbours))
