from __future__ import annotations

from functools import reduce

import numpy as np
import pytest

from sessionlift.llm.spectrum import Spectrum, rank_one_update, solve_secular_equation
from sessionlift.llm.whitening import (
    fit_whitening,
    identity_error,
    load_whitening,
    save_whitening,
    whiten,
)
from tests.llm.embeddings import (
    COLLIDING_COLUMN_NAMES,
    INVALID_EMBEDDINGS,
    create_embeddings_df,
    build_embedding_rows,
    pad_vector,
)


def assert_valid_eigendecomposition(matrix, eigenvalues, eigenvectors):
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(matrix)), atol=1e-12
    )
    np.testing.assert_allclose(
        eigenvectors * eigenvalues @ eigenvectors.T,
        matrix,
        atol=1e-12 * np.abs(matrix).max(),
    )
    assert list(eigenvalues) == sorted(eigenvalues)


def test_secular_roots_interlace_poles_with_tiny_weights():
    poles = np.array([0, 1e-9, 0.5, 0.5 + 1e-13, 1])
    weights = np.array([0.3, 1e-26, 0.2, 1e-3, 1e-20])
    roots, differences = solve_secular_equation(poles, weights)
    updated_matrix = np.diag(poles) + np.sqrt(np.outer(weights, weights))
    np.testing.assert_allclose(roots, np.linalg.eigvalsh(updated_matrix), atol=1e-15)
    assert (np.diag(differences) < 0).all() and (np.diag(differences, 1) > 0).all()


@pytest.mark.parametrize(
    "values",
    [
        np.zeros(6),
        [1, 1, 1, 2, 2, 7],
        1 + 1e-15 * np.arange(6),
        1 + 1e-11 * np.arange(6),
        100.0 ** np.arange(6),
    ],
    ids=["zero", "repeated", "equal but for rounding", "clustered", "graded"],
)
@pytest.mark.parametrize(
    "pull",
    [[1, -2, 3, 4, 5, -6], [0, 0, 1, 0, 1e-18, 0], [1e-9] * 6, [0] * 6, [1e8, 1] * 3],
)
def test_rank_one_update_returns_valid_eigendecomposition(values, pull):
    values, (vectors, _) = np.array(values, float), np.linalg.qr(
        np.random.default_rng(0).standard_normal((6, 6))
    )
    update_vector = vectors @ np.array(pull, float)
    assert_valid_eigendecomposition(
        vectors * values @ vectors.T + np.outer(update_vector, update_vector),
        *rank_one_update(values, vectors, update_vector),
    )


def test_row_updates_and_merged_blocks_yield_same_scatter_matrix():
    rows = np.random.default_rng(1).standard_normal((90, 12)) * np.arange(12) + 50
    empty = Spectrum.empty(12)
    centred = rows - rows.mean(axis=0)
    incremental = reduce(Spectrum.with_rows, rows[:, None], empty)
    merged = reduce(
        Spectrum.merged,
        [empty, *map(empty.with_rows, np.split(rows, [1, 5, 60])), empty],
    )
    for spectrum in (incremental, Spectrum.unpacked(merged.packed())):
        assert spectrum.rows == 90
        np.testing.assert_allclose(spectrum.mean, rows.mean(axis=0))
        assert_valid_eigendecomposition(
            centred.T @ centred, spectrum.values, spectrum.vectors
        )


def test_components_match_full_covariance_pca_with_large_mean_offset(spark):
    rng = np.random.default_rng(2)
    rows = build_embedding_rows(
        rng.standard_normal((400, 16)) @ rng.standard_normal((16, 16)) + 1e7
    )
    valid_rows = [*rows, rows[0], (None, rows[1][1], None)]
    df = create_embeddings_df(spark, valid_rows + INVALID_EMBEDDINGS, partitions=11)
    matrix = np.array([vector for _, vector, _ in valid_rows])
    variances, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(np.cov(matrix.T, bias=True))
    )

    model = fit_whitening(df, components=3)
    assert model.rows == len(valid_rows)
    np.testing.assert_allclose(
        model.explained, variances[:3] / variances.sum(), rtol=1e-9
    )
    signs = np.sign(np.diag(model.directions @ eigenvectors))
    whitened_df = whiten(df, model)
    results = whitened_df.toArrow().to_pylist()
    assert len(results) == len(valid_rows) + len(INVALID_EMBEDDINGS)
    for row in results:
        assert all(row[name] == name for name in COLLIDING_COLUMN_NAMES)
        if (row["vec_id"] or 0) >= 9000:
            assert row["whitened"] is None
        else:
            expected = (
                (row["embedding"] - matrix.mean(axis=0))
                @ eigenvectors[:, :3]
                * signs
                / np.sqrt(variances[:3])
            )
            np.testing.assert_allclose(row["whitened"], expected, atol=1e-6)
    assert identity_error(whitened_df) < 1e-9 < identity_error(df, "embedding")


def test_whitening_zero_pads_short_vectors_and_handles_equal_variances(spark):
    vectors = [[1.0], [-1.0], [0.0, 1.0], [0.0, -1.0, 0.0], []]
    df = create_embeddings_df(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    )
    model = fit_whitening(df)
    np.testing.assert_allclose(model.variances, [0.4, 0.4])
    for row in whiten(df, model).collect():
        assert np.linalg.norm(row.whitened) == pytest.approx(
            np.linalg.norm(pad_vector(row.embedding, 3)) / 0.4**0.5
        )


def test_model_save_load_round_trip_is_exact(spark, tmp_path):
    df = create_embeddings_df(
        spark,
        build_embedding_rows(np.random.default_rng(3).standard_normal((30, 5))),
        partitions=1,
    )
    for model in (
        fit_whitening(df, components=2),
        fit_whitening(df.limit(1)),
        fit_whitening(df.limit(0)),
    ):
        save_whitening(spark, model, str(tmp_path))
        np.testing.assert_equal(vars(load_whitening(spark, str(tmp_path))), vars(model))


@pytest.mark.parametrize(
    "rows",
    [[], INVALID_EMBEDDINGS, [(1, [0.1, 0.7], 0)] * 7, [(1, [0.1, 0.7], 0)] * 5001],
    ids=["empty", "unusable", "copies", "copies whose mean is rounded"],
)
def test_zero_variance_input_has_no_components(spark, rows):
    df = create_embeddings_df(spark, rows, partitions=2)
    whitened_df = whiten(df, fit_whitening(df, components=4))
    assert [row.whitened or [] for row in whitened_df.collect()] == [[]] * len(rows)
    assert identity_error(whitened_df) == 0
