"""Batched, scaled forward-backward algorithm for hidden Markov models and linear-chain CRFs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np

from sessionlift.llm.arrays import lengths_to_offsets, lengths_to_run_ids, concat_ranges

_LANE_TOKENS = 512
_STEPS_PER_RESCALING = 8


def _indices_by_timestep(starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Return, for each timestep, the current index of every active range. Ranges must be sorted longest first."""
    batch_sizes = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    return [starts[:batch_size] + step for step, batch_size in enumerate(batch_sizes)]


class Lattice:
    """State lattice for a batch of sequences with the given ``lengths``, concatenated in ``symbols``.

    A path's weight is the product of ``start[first state]``, ``transition[from, to]`` for each step and
    ``emission[state, symbol]`` for each token. All weights must be positive.

    Sequences are split into chunks (lanes) that are processed as one vectorized batch, so a very long sequence needs no
    more Python iterations than a short one. The result is exact: each lane is initialized with the forward message from
    the preceding lanes.
    """

    def __init__(
        self,
        start: np.ndarray,
        transition: np.ndarray,
        emission: np.ndarray,
        symbols: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        self._transition = transition
        self._by_symbol = np.ascontiguousarray(emission.T)
        self._symbols = symbols
        lane_counts = -(-lengths // _LANE_TOKENS)
        seq_ids = lengths_to_run_ids(lane_counts)
        lane_offsets = (
            concat_ranges(np.zeros_like(lane_counts), lane_counts) * _LANE_TOKENS
        )
        lane_starts = lengths_to_offsets(lengths)[seq_ids] + lane_offsets
        lane_sizes = np.minimum(lengths[seq_ids] - lane_offsets, _LANE_TOKENS)
        self._by_size = np.argsort(-lane_sizes, kind="stable")
        seq_order = np.argsort(-lane_counts, kind="stable")
        self._later_lanes = _indices_by_timestep(
            lengths_to_offsets(lane_counts)[seq_order], lane_counts[seq_order]
        )[1:]

        chained_lanes = self._by_size[lane_counts[seq_ids[self._by_size]] > 1]
        self._transfers = np.zeros((len(start), len(start), len(seq_ids)))
        self._transfers[:, :, chained_lanes] = self._transfer_matrices(
            lane_starts[chained_lanes], lane_sizes[chained_lanes]
        )
        self._arriving = np.zeros((len(start), len(seq_ids)))
        priors = np.repeat(start[:, None], len(seq_ids), axis=1)
        for lanes in self._later_lanes:
            prev_alpha = np.einsum(
                "ijl,jl->il", self._transfers[:, :, lanes - 1], priors[:, lanes - 1]
            )
            self._arriving[:, lanes] = prev_alpha / prev_alpha.sum(axis=0)
            priors[:, lanes] = transition.T @ self._arriving[:, lanes]

        self._tokens = _indices_by_timestep(
            lane_starts[self._by_size], lane_sizes[self._by_size]
        )
        self._priors = np.ascontiguousarray(priors[:, self._by_size])
        self._owners = seq_ids[self._by_size]
        self._sequences = len(lengths)

    @cached_property
    def log_totals(self) -> np.ndarray:
        """The natural log of each sequence's total path weight, computed without storing the forward probabilities."""
        return self._sum_logs([scale for _, scale in self._forward()])

    def _emitted(self, positions: np.ndarray) -> np.ndarray:
        # A symbol's weights share a cache line, so gathering rows and transposing is faster than gathering columns.
        return self._by_symbol.take(self._symbols.take(positions), axis=0).T.copy()

    def _transfer_matrices(
        self, lane_starts: np.ndarray, lane_sizes: np.ndarray
    ) -> np.ndarray:
        """Return each lane's path weights, up to a scale factor, indexed by ``[last state, first state, lane]``."""
        num_states = len(self._transition)
        result = np.repeat(np.eye(num_states)[:, :, None], len(lane_starts), axis=2)
        product = result.copy()
        for step, (positions, next_positions) in enumerate(
            pairwise([*_indices_by_timestep(lane_starts, lane_sizes), []])
        ):
            if step:
                product = (
                    self._transition.T @ product.reshape(num_states, -1)
                ).reshape(product.shape)
            product *= self._emitted(positions)[:, None, :]
            if step % _STEPS_PER_RESCALING == 0:
                product /= product.sum(axis=(0, 1))
            result[:, :, len(next_positions) : len(positions)] = product[
                :, :, len(next_positions) :
            ]
            product = product[:, :, : len(next_positions)]
        return result

    def _forward(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each lane's normalized forward probabilities and scaling factor, one timestep at a time."""
        prior = self._priors
        for positions in self._tokens:
            alpha = self._emitted(positions)
            alpha *= prior[:, : len(positions)]
            scale = alpha.sum(axis=0)
            alpha *= 1 / scale
            prior = self._transition.T @ alpha
            yield alpha, scale

    def _sum_logs(self, scales: list[np.ndarray]) -> np.ndarray:
        log_sums = np.zeros(len(self._owners))
        for scale in scales:
            log_sums[: len(scale)] += np.log(scale)
        return np.bincount(self._owners, log_sums, self._sequences)

    def posteriors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all token positions (in unspecified order), their state marginals and the expected transition counts.

        The forward pass also caches :attr:`log_totals`, so reading it afterwards needs no extra computation.
        """
        marginals = np.empty((len(self._transition), len(self._symbols)))
        beliefs = []
        scales = []
        offset = 0
        for belief, scale in self._forward():
            beliefs.append(marginals[:, offset : offset + len(scale)])
            beliefs[-1][:] = belief
            scales.append(scale)
            offset += len(scale)
        self.log_totals = self._sum_logs(scales)

        beta = np.ones_like(self._arriving)
        for lanes in reversed(self._later_lanes):
            message = self._transition @ np.einsum(
                "ijl,il->jl", self._transfers[:, :, lanes], beta[:, lanes]
            )
            beta[:, lanes - 1] = message / message.sum(axis=0)
        beta = np.ascontiguousarray(beta[:, self._by_size])

        alphas = [self._arriving[:, self._by_size], *beliefs]
        pair_weights = np.zeros_like(self._transition)
        num_started = 0
        for step in reversed(range(len(self._tokens))):
            batch_size = len(self._tokens[step])
            prev_alpha = alphas[step][:, :batch_size]
            belief = alphas[step + 1]
            belief *= beta[:, :batch_size]
            if num_started < batch_size:
                belief[:, num_started:] /= belief[:, num_started:].sum(axis=0)
            posterior_ratio = belief / (
                self._transition.T @ prev_alpha if step else self._priors
            )
            pair_weights += prev_alpha @ posterior_ratio.T
            beta[:, :batch_size], num_started = (
                self._transition @ posterior_ratio,
                batch_size,
            )
        return (
            np.concatenate([np.zeros(0, np.int64), *self._tokens]),
            marginals,
            pair_weights * self._transition,
        )


def sum_by_group(group_ids: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Sum the columns of ``weights`` by group, returning an array of shape ``(len(weights), size)``."""
    group_ids = group_ids.astype(np.intp, copy=False)
    return np.stack([np.bincount(group_ids, row, size) for row in weights]).astype(
        float, copy=False
    )
