from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from sessionlift.llm.kd_tree import KdTree
from sessionlift.llm.neighbours import (
    RandomProjection,
    build_index,
    chi_square_quantile,
    load_index,
    nearest_neighbours,
    save_index,
    search_block,
)
from sessionlift.llm.vectors import map_tiles
from sessionlift.storage.scratch import scratch_scope
from tests.llm.corpora import physical_plan
from tests.llm.embeddings import (
    INVALID_EMBEDDINGS,
    clustered,
    create_embeddings_df,
    build_embedding_rows,
    pad_vector,
)


def find_exact_neighbours(rows, query_ids, count):
    dim = max(len(vector) for _, vector, _ in rows)
    vectors_by_id = {vec_id: pad_vector(vector, dim) for vec_id, vector, _ in rows}
    top_k_by_query = {
        query_id: sorted(
            (-(vectors_by_id[query_id] @ vectors_by_id[vec_id]), vec_id)
            for vec_id in vectors_by_id
            if vec_id != query_id
        )[:count]
        for query_id in query_ids
    }
    return {
        query_id: [(vec_id, -negated_score) for negated_score, vec_id in top_k]
        for query_id, top_k in top_k_by_query.items()
    }


def group_by_query(result_df):
    neighbours_by_query = defaultdict(list)
    for row in result_df.orderBy("query_id", "rank").collect():
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


def test_chi_square_quantiles_match_published_values():
    actual = [
        chi_square_quantile(*case)
        for case in ((0.95, 1), (0.5, 2), (0.95, 8), (0.99, 7), (0.05, 30))
    ]
    assert actual == pytest.approx([3.841, 1.386, 15.507, 18.475, 18.493], abs=1e-3)


def test_kd_tree_finds_all_points_within_radius_and_prunes_most_leaves():
    rng = np.random.default_rng(6)
    points = rng.random((3001, 3))
    queries = rng.random((40, 3))
    tree, leaf_members = KdTree.build(points, 200)
    leaf_ids = tree.leaf_of(points)
    assert {len(members) for members in leaf_members} == {11, 12}
    assert all(
        (leaf_ids[members] == leaf).all() for leaf, members in enumerate(leaf_members)
    )
    query_leaf_pairs = set(zip(*tree.leaves_within(queries, np.full(40, 0.01))))
    query_indices, point_indices = np.nonzero(
        np.square(queries[:, None] - points).sum(axis=2) <= 0.01
    )
    assert set(zip(query_indices, leaf_ids[point_indices])) <= query_leaf_pairs
    assert len(query_leaf_pairs) < 0.05 * 40 * tree.leaves


@pytest.mark.parametrize(
    ("clusters", "most_verified"),
    [(60, 0.1), (6000, 0.9)],
    ids=["clustered", "structureless"],
)
def test_early_stopping_maintains_recall_and_skips_rows(clusters, most_verified):
    vectors = clustered(7, 6000, 48, clusters, 0.3)
    queries = vectors[::30]
    projection = RandomProjection(
        np.random.default_rng(0).standard_normal((49, 8)), 1.0
    )
    result = search_block(
        queries,
        np.full(200, -np.inf),
        vectors,
        projection,
        20,
        chi_square_quantile(0.95, 8),
    )
    ground_truth = np.argsort(-queries @ vectors.T)[:, :20]
    assert (
        np.mean(
            [
                np.isin(top_k, rows).mean()
                for top_k, rows in zip(ground_truth, result.rows)
            ]
        )
        >= 0.93
    )
    assert result.verified < most_verified * 200 * 6000


def test_recall_across_many_cells_with_unnormalized_vectors(spark):
    vectors = clustered(8, 1500, 24, 12, 0.8) * np.random.default_rng(8).lognormal(
        0, 0.5, (1500, 1)
    )
    rows = build_embedding_rows(vectors)
    embeddings_df = create_embeddings_df(spark, rows)
    index = build_index(embeddings_df, max_neighbours=10, cell_rows=100)
    assert index.vectors.count() == 1500 and index.cells.leaves == 16
    actual = group_by_query(
        nearest_neighbours(index, embeddings_df.filter("vec_id % 10 = 0"), 10)
    )
    expected = find_exact_neighbours(rows, range(0, 1500, 10), 10)
    assert (
        sum(
            len(dict(actual[query_id]).keys() & dict(top_k))
            for query_id, top_k in expected.items()
        )
        >= 0.95 * 1500
    )
    for query_id, top_k in actual.items():
        assert [score for _, score in top_k] == pytest.approx(
            [vectors[query_id] @ vectors[vec_id] for vec_id, _ in top_k], rel=1e-12
        )
        assert len(top_k) == 10 and top_k == sorted(top_k, key=lambda pair: -pair[1])


@pytest.mark.parametrize(
    "count", [4, 200], ids=["fewer candidates than wanted", "a third are copies"]
)
def test_breaks_ties_by_smallest_id_and_ignores_invalid_rows(spark, count):
    vectors = np.random.default_rng(9).integers(1, 4, (count, 4)).astype(float)
    vectors[::3] = 3
    rows = [*build_embedding_rows(vectors), (-5, [-2.0], None)]
    embeddings_df = create_embeddings_df(
        spark,
        [
            *rows,
            *rows[:3],
            *INVALID_EMBEDDINGS,
            (9010, [0.0, -0.0], 0),
            (9011, [], 0),
            (None, [9.0] * 4, 0),
        ],
    )
    index = build_index(embeddings_df, max_neighbours=7, cell_rows=20)
    actual = group_by_query(
        nearest_neighbours(index, embeddings_df, 7, confidence=1 - 1e-9)
    )
    assert actual == find_exact_neighbours(rows, [row[0] for row in rows], 7)


def test_saved_index_returns_same_results_after_scratch_cleanup(spark, tmp_path):
    embeddings_df = create_embeddings_df(
        spark, build_embedding_rows(clustered(10, 200, 6, 4, 0.5))
    )
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    with scratch_scope(spark):
        index = build_index(embeddings_df, max_neighbours=3, cell_rows=60)
        expected = group_by_query(nearest_neighbours(index, queries_df, 3))
        save_index(index, str(tmp_path))
    assert (
        group_by_query(
            nearest_neighbours(load_index(spark, str(tmp_path)), queries_df, 3)
        )
        == expected
    )
    assert len(expected) == 10 and index.cells.leaves == 4


def test_empty_index_returns_no_rows_and_enforces_max_neighbours(spark):
    index = build_index(create_embeddings_df(spark, []), max_neighbours=3)
    assert (
        nearest_neighbours(
            index, create_embeddings_df(spark, [(1, [1.0], 0)]), 3
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="1 to 3"):
        nearest_neighbours(index, create_embeddings_df(spark, []), 4)


def test_tiles_stay_bounded_under_skew_and_cover_each_pair_once(spark):
    def create_skewed_df(num_rows):
        return spark.range(num_rows).selectExpr(
            "id AS vec_id", "int(IF(id % 10 = 0, id % 3 + 1, 0)) AS cell"
        )

    def count_tile_rows(query_rows, indexed_rows):
        return {"asking": [len(query_rows)], "held": [len(indexed_rows)]}

    tiles_df = map_tiles(
        create_skewed_df(300),
        create_skewed_df(3000),
        count_tile_rows,
        "asking long, held long",
        query_block=100,
        row_block=1000,
    )
    tile_sizes = np.array(tiles_df.collect())
    assert tile_sizes.prod(axis=1).sum() == 270 * 2700 + 3 * 10 * 100
    assert (tile_sizes.max(axis=0) <= [130, 1100]).all()
    assert "hashpartitioning(tile" not in physical_plan(tiles_df)
