"""Suffix array and longest common prefix (LCP) array construction for the symbols of one shard."""

from __future__ import annotations

import numpy as np

from sessionlift.llm.arrays import run_start_mask


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. Symbols must be between 0 and 2**31 - 2.

    Uses prefix doubling: each round doubles the compared prefix length and re-sorts only the suffixes still tied.
    """
    size = len(symbols)
    ranks = np.append(symbols.astype(np.int64) + 1, 0)
    order = np.arange(size)
    tied = np.arange(size)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] << 32 | ranks.take(suffixes + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_run_start) + 1
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        prefix_length = 2 * prefix_length
    return order


def _common_prefix_lengths(
    padded: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of distinct suffixes, comparing windows that double in size."""
    lengths = (padded[left] == padded[right]).astype(np.int64)
    pending, window_size = np.flatnonzero(lengths), 1
    while len(pending):
        offsets = lengths[pending, None] + np.arange(window_size)
        left_window, right_window = (
            padded.take(side[pending, None] + offsets, mode="clip")
            for side in (left, right)
        )
        matches = left_window == right_window
        is_full_match = matches.all(axis=1)
        lengths[pending] += np.where(is_full_match, window_size, matches.argmin(axis=1))
        pending, window_size = pending[is_full_match], 2 * window_size
    return lengths


def lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each suffix in ``order`` and its predecessor.

    Only adjacent suffixes preceded by different symbols are compared. Every other value is derived from the match one
    position earlier in the text, which keeps the running time near-linear even if the text is one repeated word.
    """
    padded = np.append(symbols, -1)
    irreducible = np.flatnonzero(run_start_mask(padded[order - 1]))[1:]
    match_ends = np.arange(len(symbols))
    match_ends[order[irreducible]] += _common_prefix_lengths(
        padded, order[irreducible], order[irreducible - 1]
    )
    return np.maximum.accumulate(match_ends)[order] - order
