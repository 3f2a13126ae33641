"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

Each update deflates the unaffected eigenpairs, finds the remaining eigenvalues as the roots of a secular equation
(Bunch, Nielsen and Sorensen, 1978), and computes the eigenvectors from weights recomputed to match those roots exactly
(Gu and Eisenstat, 1994).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

_ROUNDING_TOLERANCE = 8 * np.finfo(float).eps
_MAX_ITERATIONS = 200


def solve_secular_equation(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the roots of ``1 + sum(weights / (poles - x))`` and the differences ``poles - root`` for each root.

    Poles must be ascending and weights positive. Root i lies between pole i and the next pole. It is computed as an
    offset from the nearer of the two, which avoids cancellation in the differences. Each iteration solves a rational
    approximation with just those two poles, and falls back to bisection if the solution is outside the bracket.
    """
    index = np.arange(len(poles))
    gaps = np.append(np.diff(poles), 2 * weights.sum())
    in_right_half = (
        1 + (weights / (poles - poles[:, None] - gaps[:, None] / 2)).sum(axis=1) < 0
    )
    in_right_half[-1] = False
    origins = poles[index + in_right_half]
    shifted_poles = poles - origins[:, None]
    left_mask = np.tri(len(poles))
    left = np.where(in_right_half, -gaps, 0)
    right = np.where(in_right_half, 0, gaps)
    low = left
    high = right
    offsets = (left + right) / 2
    for _ in range(_MAX_ITERATIONS):
        differences = shifted_poles - offsets[:, None]
        terms = weights / differences
        residual = 1 + terms.sum(axis=1)
        unconverged = np.abs(residual) > _ROUNDING_TOLERANCE * (
            1 + np.abs(terms).sum(axis=1)
        )
        if not unconverged.any():
            break
        low = np.where(residual < 0, offsets, low)
        high = np.where(residual < 0, high, offsets)
        derivatives = terms / differences
        left_term = (derivatives * left_mask).sum(axis=1) * (left - offsets)
        right_term = (derivatives * (1 - left_mask)).sum(axis=1) * (right - offsets)
        left_weight = left_term * (left - offsets)
        right_weight = right_term * (right - offsets)
        c = residual - left_term - right_term
        a = c * (left + right) + left_weight + right_weight
        b = left_weight * right + right_weight * left
        sqrt_discriminant = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            estimates = np.where(
                a > 0,
                2 * b / (a + sqrt_discriminant),
                (a - sqrt_discriminant) / (2 * c),
            )
        next_offsets = np.where(
            (low < estimates) & (estimates < high), estimates, (low + high) / 2
        )
        offsets = np.where(unconverged, next_offsets, offsets)
    return origins + offsets, shifted_poles - offsets[:, None]


def rank_one_update(
    eigvals: np.ndarray, eigvecs: np.ndarray, update: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix's ascending eigenvalues and column eigenvectors after adding ``outer(update, update)`` to it."""
    coeffs, eigvecs = update @ eigvecs, eigvecs.copy()
    scale = max(eigvals.max(initial=0), coeffs @ coeffs)
    active = np.flatnonzero(
        np.abs(coeffs) * np.linalg.norm(coeffs) > _ROUNDING_TOLERANCE * scale
    )
    if not len(active):
        return eigvals, eigvecs

    # Deflate repeated eigenvalues: a Householder reflection in their eigenspace zeroes all but the first coefficient.
    group_starts = np.flatnonzero(
        np.diff(eigvals[active], prepend=-np.inf) > _ROUNDING_TOLERANCE * scale
    )
    group_sizes = np.diff(group_starts, append=len(active))
    for start, size in zip(group_starts[group_sizes > 1], group_sizes[group_sizes > 1]):
        group = active[start : start + size]
        reflector = coeffs[group]
        coeffs[group[0]] = -math.copysign(np.linalg.norm(reflector), reflector[0])
        reflector[0] -= coeffs[group[0]]
        eigvecs[:, group] -= np.outer(
            eigvecs[:, group] @ reflector, 2 * reflector / (reflector @ reflector)
        )
    active = active[group_starts]

    poles = eigvals[active] / scale
    roots, differences = solve_secular_equation(poles, coeffs[active] ** 2 / scale)
    corrected_coeffs = np.sqrt(
        np.prod(differences / (poles - poles[:, None] - np.eye(len(poles))), axis=0)
    )
    rotation = np.copysign(corrected_coeffs, coeffs[active]) / differences
    eigvecs[:, active] = eigvecs[:, active] @ (
        rotation.T / np.linalg.norm(rotation, axis=1)
    )
    eigvals = eigvals.copy()
    eigvals[active] = roots * scale
    order = np.argsort(eigvals, kind="stable")
    return eigvals[order], eigvecs[:, order]


class Spectrum(NamedTuple):
    """The count and mean of a set of rows, and the eigenpairs of their mean-centred scatter matrix."""

    rows: float
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dim: int) -> Spectrum:
        """Return the spectrum of an empty dataset with ``dim`` dimensions."""
        return cls(0.0, np.zeros(dim), np.zeros(dim), np.eye(dim))

    @classmethod
    def unpacked(cls, flat_array: np.ndarray) -> Spectrum:
        """Deserialize a spectrum from the output of :meth:`packed`."""
        dim = math.isqrt(len(flat_array)) - 1
        n_rows, mean, eigvals, eigvecs = np.split(flat_array, [1, 1 + dim, 1 + 2 * dim])
        return cls(n_rows[0], mean, eigvals, eigvecs.reshape(dim, dim))

    def packed(self) -> np.ndarray:
        """Serialize all fields into one flat array."""
        return np.concatenate(
            [[self.rows], self.mean, self.values, self.vectors.ravel()]
        )

    def with_rows(self, block: np.ndarray) -> Spectrum:
        """Return the spectrum with a block of rows added, using one rank-one update per centred row.

        A block with more rows than columns is first reduced to the R factor of its QR decomposition, which has fewer
        rows but exactly the same scatter matrix.
        """
        mean = block.mean(axis=0)
        centred = block - mean
        return self._updated(
            len(block),
            mean,
            np.linalg.qr(centred, "r") if len(block) > len(mean) > 0 else centred,
        )

    def merged(self, other: Spectrum) -> Spectrum:
        """Return this spectrum merged with ``other``, using one rank-one update per eigenpair."""
        return self._updated(
            other.rows,
            other.mean,
            (other.vectors * np.sqrt(other.values)).T[other.values > 0],
        )

    def _updated(
        self, n_rows: float, mean: np.ndarray, updates: np.ndarray
    ) -> Spectrum:
        total_rows = max(self.rows + n_rows, 1)
        mean_delta = mean - self.mean
        eigvals, eigvecs = self.values, self.vectors
        # The last update re-centres both scatter matrices on the combined mean.
        for update in (
            *updates,
            mean_delta * math.sqrt(self.rows * n_rows / total_rows),
        ):
            eigvals, eigvecs = rank_one_update(eigvals, eigvecs, update)
        return Spectrum(
            self.rows + n_rows,
            self.mean + mean_delta * (n_rows / total_rows),
            eigvals,
            eigvecs,
        )
