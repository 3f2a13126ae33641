"""Maximal repeat detection from the deep internal nodes of a word-level suffix tree, processed as subtrees.

A subtree is stored as its leaves sorted by path, plus each leaf's longest common prefix (LCP) length with the previous
one. The leaves under a full-depth node are the occurrences of one window, and all but the earliest are repeats. A
repeat extends to the right if an earlier leaf is under the same child of the node, and to the left if an earlier leaf
is preceded by the same word. A maximal repeat can therefore only end at a branching node and only start at a
left-diverse node.
"""

from __future__ import annotations

import numpy as np

from sessionlift.llm.arrays import run_start_mask

# Sentinel for a missing neighbour at a passage boundary. It is treated as unequal to every word and to itself.
NO_WORD = np.uint64(0)


def make_leaf_dtype(window: int) -> np.dtype:
    """Return the structured dtype of a leaf record.

    ``path`` holds 32 bits of each word's hash, followed by a checksum of the remaining bits. ``neighbours`` holds the
    words before and after the window. ``undecided`` flags each side on which the leaf may still be a repeat boundary.
    """
    position = [("place", np.int64), ("variant", np.int64), ("start", np.int32)]
    return np.dtype(
        [
            ("path", np.uint32, window + 1),
            ("neighbours", np.uint64, 2),
            *position,
            ("undecided", bool, 2),
        ]
    )


def _group_leaves_by_path(leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaves sorted by path, and the id of the full-depth node that each belongs to."""
    depth = leaves.dtype["path"].shape[0]
    leaves = leaves.take(
        np.argsort(np.ascontiguousarray(leaves["path"]).view(f"S{4 * depth}").ravel())
    )
    lcp = np.zeros(len(leaves), np.int64)
    mismatches = leaves["path"][1:] != leaves["path"][:-1]
    lcp[1:] = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    return leaves, np.cumsum(lcp < depth)


def _corpus_order_ranks(leaves: np.ndarray) -> np.ndarray:
    """Return each leaf's dense rank by corpus position. Leaves from duplicate rows get the same rank."""
    order = np.lexsort([leaves[field] for field in ("start", "variant", "place")])
    field_changed = [
        run_start_mask(leaves[field][order]) for field in ("start", "variant", "place")
    ]
    ranks = np.empty(len(leaves), np.int64)
    ranks[order] = np.cumsum(np.any(field_changed, axis=0))
    return ranks


def _is_earliest_in_run(ranks: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the leaves with the minimum rank in their run, where ``is_run_start`` delimits the runs."""
    return (
        ranks
        == np.minimum.reduceat(ranks, np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
    )


def find_repeat_boundaries(
    leaves: np.ndarray, is_complete: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the leaves where a maximal repeat starts (side 0) or ends (side 1), their sides, and the undecided leaves.

    If ``is_complete`` is false, a later batch may still contain an earlier leaf. The undecided leaves (about one per
    node and neighbour) must then be passed in again with the next batch. All other leaves can be discarded.
    """
    leaves, node_ids = _group_leaves_by_path(leaves)
    ranks = _corpus_order_ranks(leaves)
    for side, neighbours in enumerate(leaves["neighbours"].T):
        order = np.lexsort((neighbours, node_ids))
        is_run_start = (
            run_start_mask(node_ids[order])
            | run_start_mask(neighbours[order])
            | (neighbours[order] == NO_WORD)
        )
        leaves["undecided"][order, side] &= _is_earliest_in_run(
            ranks[order], is_run_start
        )
    is_repeat = ~_is_earliest_in_run(ranks, run_start_mask(node_ids))
    is_boundary = (
        leaves["undecided"]
        & is_repeat[:, None]
        & (is_complete | (leaves["neighbours"] == NO_WORD))
    )
    leaves["undecided"] &= ~is_boundary & (not is_complete)
    boundary_indices, sides = np.nonzero(is_boundary)
    return (
        leaves.take(boundary_indices),
        sides,
        leaves.take(np.flatnonzero(leaves["undecided"].any(axis=1))),
    )
