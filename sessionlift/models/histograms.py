"""Executor-side functions that route blocks of binned rows through trees and aggregate residuals per node.

A tree is an array of ``NODE_DTYPE``. A row goes ``left`` if its bin for ``feature`` is at most ``cut``. Both child
pointers of a leaf refer to the leaf itself.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

NODE_DTYPE = np.dtype(
    [(name, np.int64) for name in ("feature", "cut", "left", "right")]
    + [
        (name, np.float64)
        for name in ("threshold", "prediction", "weight", "rows", "squares", "gain")
    ]
)
LEARNED_FROM, NOT_DRAWN, HELD_OUT = ROLES = range(3)

# MLlib does not support missing values. A sentinel below every real value lets a split still isolate them.
MISSING = -1e18

# Integer multiples of this step sum exactly, so splits do not depend on row order.
_QUANTIZATION_STEP = 2.0**-24
_BLOCK_BYTES = 2**18
# Small enough for a batch's indices and residuals to fit in the CPU cache.
_MAX_CELLS_PER_BATCH = 2**15
_MAX_JOINT_BINS = 2**12
# Below this row count, marginalizing the joint bins is slower than aggregating each column separately.
_MIN_JOINT_ROWS = 2**13

Batches = Iterable[pa.RecordBatch]


class PartialTree(NamedTuple):
    """A fold's tree under construction: its ``nodes`` so far and its row subsampling parameters."""

    nodes: np.ndarray
    seed: int
    row_share: float


class SplitCandidate(NamedTuple):
    """A node to evaluate for a split on one of its ``columns``. A root node is its own ``parent``."""

    fold: int
    node: int
    parent: int
    smaller_sibling: int | None
    columns: np.ndarray


def binned_row_dtype(num_features: int, bins: int, num_folds: int) -> np.dtype:
    """Return the dtype of a binned row: its key hash, fold, residual per fold model and bin index per feature."""
    bin_type = np.min_scalar_type(bins - 1)
    return np.dtype(
        [
            ("draw", "u8"),
            ("fold", "i4"),
            ("residuals", "f8", (num_folds,)),
            ("cells", bin_type, (num_features,)),
        ]
    )


def feature_columns(feature_lists: pa.ListArray, num_features: int) -> np.ndarray:
    """Convert feature lists to a ``(num_features, rows)`` array of doubles, replacing null and NaN with ``MISSING``."""
    columns = (
        feature_lists.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, num_features)
        .T.astype(float, order="C")
    )
    columns[np.isnan(columns)] = MISSING
    return columns


def binned_blocks(
    batches: Batches, kind: np.dtype, edges: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Bin rows with ``draw``, ``fold``, ``label`` and ``numbers`` (feature) columns, and pack them into blocks."""
    for batch in filter(len, batches):
        rows = np.empty(len(batch), kind)
        features = feature_columns(batch["numbers"], len(edges))
        rows["draw"], rows["fold"] = batch["draw"].to_numpy(), batch["fold"].to_numpy()
        rows["residuals"] = batch["label"].to_numpy(zero_copy_only=False)[:, None]
        if not (np.isfinite(features).all() and np.isfinite(rows["residuals"]).all()):
            raise ValueError("Features and labels must be finite")
        for feature_idx, feature_edges in enumerate(edges):
            rows["cells"][:, feature_idx] = _bin_indices(
                feature_edges, features[feature_idx]
            )
        yield _pack_rows(rows)


def _bin_indices(edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the number of edges below each value. With few edges, counting is faster than binary search."""
    if len(edges) > np.iinfo(np.uint8).max:
        return np.searchsorted(edges, values)
    return (edges[:, None] < values).view(np.uint8).sum(axis=0, dtype=np.uint8)


def _pack_rows(rows: np.ndarray) -> pa.RecordBatch:
    blocks = np.array_split(rows, rows.nbytes // _BLOCK_BYTES + 1)
    return pa.record_batch({"block": [block.tobytes() for block in blocks]})


def _unpack_batches(
    batches: Batches, kind: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in filter(len, batches):
        rows = np.frombuffer(
            bytearray().join(block.as_buffer() for block in batch["block"]), kind
        )
        yield rows, np.ascontiguousarray(rows["cells"])


def _leaf_indices(
    nodes: np.ndarray, bin_matrix: np.ndarray, row_indices: np.ndarray | None = None
) -> np.ndarray:
    """Return the leaf index of every row, or only of ``row_indices`` if given."""
    row_offsets = (
        np.arange(len(bin_matrix)) if row_indices is None else row_indices
    ) * bin_matrix.shape[1]
    children = np.column_stack([nodes["left"], nodes["right"]])
    node_ids = np.zeros(len(row_offsets), np.int64)
    level = np.zeros(1, np.int64)
    while len(level := children[level[children[level, 0] != level]].ravel()):
        goes_right = bin_matrix.take(
            row_offsets + nodes["feature"].take(node_ids)
        ) > nodes["cut"].take(node_ids)
        node_ids = children.take(2 * node_ids + goes_right)
    return node_ids


def _subsample_mask(row_hashes: np.ndarray, tree: PartialTree) -> np.ndarray:
    odd_multiplier = np.random.default_rng(tree.seed).integers(
        2**64, dtype=np.uint64
    ) | np.uint64(1)
    return row_hashes * odd_multiplier <= np.uint64(
        math.ceil(tree.row_share * 2**64) - 1
    )


def less_outputs(
    batches: Batches, kind: np.dtype, trees: Sequence[tuple[int, np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    """Subtract the weighted predictions of each ``(fold, tree)`` from that fold's residuals and yield the blocks."""
    for rows, bin_matrix in _unpack_batches(batches, kind):
        for fold, nodes in trees:
            rows["residuals"][:, fold - 1] -= (nodes["weight"] * nodes["prediction"])[
                _leaf_indices(nodes, bin_matrix)
            ]
        yield _pack_rows(rows)


def _encode_sparse_histogram(histogram: np.ndarray) -> dict[str, bytes]:
    non_empty = histogram.imag > 0
    return {"filled": non_empty.tobytes(), "totals": histogram[non_empty].tobytes()}


def _bundle_features(bin_matrix: np.ndarray) -> list[tuple[dict[int, int], np.ndarray]]:
    """Group columns into bundles with few joint bins, returned as (bin count per column, joint bin per row) pairs."""
    bin_counts = (bin_matrix.max(axis=0).astype(int) + 1).tolist()
    remaining = sorted(range(len(bin_counts)), key=bin_counts.__getitem__)
    bundles = []
    columns = np.empty(bin_matrix.shape[::-1], bin_matrix.dtype)
    step = _MAX_CELLS_PER_BATCH // len(bin_counts) + 1
    for start in range(0, len(bin_matrix), step):
        columns[:, start : start + step] = bin_matrix[start : start + step].T
    while remaining:
        column = remaining.pop()
        members, joint_bins = {column: bin_counts[column]}, columns[column].astype(
            np.promote_types(bin_matrix.dtype, np.uint16)
        )
        # Count constant columns as two bins to bound the number of columns per bundle.
        while (
            remaining
            and math.prod(
                max(bin_counts[member], 2) for member in [*members, remaining[0]]
            )
            <= _MAX_JOINT_BINS
        ):
            column = remaining.pop(0)
            members[column], joint_bins = (
                bin_counts[column],
                joint_bins * bin_counts[column] + columns[column],
            )
        bundles.append((members, joint_bins))
    return bundles


def _accumulate_bundled_histogram(
    histogram: np.ndarray,
    bundles: Sequence[tuple[dict[int, int], np.ndarray]],
    row_indices: np.ndarray,
    row_stats: np.ndarray,
) -> None:
    """Add the selected rows' ``row_stats`` to every column's histogram, using one addition per row and bundle."""
    for members, joint_bins in bundles:
        sums = np.zeros(math.prod(members.values()), complex)
        np.add.at(sums, joint_bins.take(row_indices).astype(np.intp), row_stats)
        for column, num_bins in members.items():
            sums = sums.reshape(num_bins, -1)
            histogram[column, :num_bins] += sums.sum(axis=1)
            sums = sums.sum(axis=0)


def node_histograms(
    batches: Batches,
    kind: np.dtype,
    bins: int,
    trees: Mapping[int, PartialTree],
    buds: Sequence[SplitCandidate],
) -> Iterator[pa.RecordBatch]:
    """Build a sparse histogram over the columns of each split candidate in ``buds``.

    ``filled`` marks the non-empty bins and ``totals`` holds their values. Each value is a complex number, so a single
    addition updates both the residual sum (real part) and the row count (imaginary part).
    """
    histograms_by_fold = defaultdict(list)
    for candidate in buds:
        histograms_by_fold[candidate.fold].append(
            (candidate, np.zeros(len(candidate.columns) * bins, complex))
        )
    for rows, bin_matrix in _unpack_batches(batches, kind):
        row_folds = rows["fold"].copy()
        row_hashes = rows["draw"].copy()
        bundles = []
        for fold, fold_histograms in histograms_by_fold.items():
            nodes = trees[fold].nodes
            row_indices = np.flatnonzero(
                (row_folds != fold) & _subsample_mask(row_hashes, trees[fold])
            )
            leaf_ids = _leaf_indices(nodes, bin_matrix, row_indices)
            candidate_rows = np.flatnonzero(
                np.isin(
                    np.arange(len(nodes)),
                    [candidate.node for candidate, _ in fold_histograms],
                ).take(leaf_ids)
            )
            leaf_ids = leaf_ids[candidate_rows].astype(np.min_scalar_type(len(nodes)))
            row_indices = row_indices[candidate_rows[leaf_ids.argsort(kind="stable")]]
            bounds = [0, *np.bincount(leaf_ids, minlength=len(nodes)).cumsum().tolist()]
            row_stats = (
                np.rint(
                    rows["residuals"][:, fold - 1][row_indices] / _QUANTIZATION_STEP
                )
                + 1j
            )
            for candidate, histogram in fold_histograms:
                num_columns = len(candidate.columns)
                end = bounds[candidate.node + 1]
                if (
                    num_columns == bin_matrix.shape[1]
                    and end - bounds[candidate.node] >= _MIN_JOINT_ROWS
                ):
                    bundles = bundles or _bundle_features(bin_matrix)
                    row_slice = slice(bounds[candidate.node], end)
                    _accumulate_bundled_histogram(
                        histogram.reshape(num_columns, bins),
                        bundles,
                        row_indices[row_slice],
                        row_stats[row_slice],
                    )
                    continue
                offsets = np.arange(num_columns)[:, None] * bins
                step = _MAX_CELLS_PER_BATCH // num_columns + 1
                for start in range(bounds[candidate.node], end, step):
                    row_slice = slice(start, min(start + step, end))
                    flat_bins = (
                        bin_matrix.take(row_indices[row_slice], axis=0).T[
                            candidate.columns
                        ]
                        + offsets
                    )
                    np.add.at(
                        histogram,
                        flat_bins.ravel(),
                        row_stats[None, row_slice].repeat(num_columns, axis=0).ravel(),
                    )
    for fold_histograms in histograms_by_fold.values():
        records = [
            {
                "fold": candidate.fold,
                "parent": candidate.parent,
                "node": candidate.node,
                **_encode_sparse_histogram(sums),
            }
            for candidate, sums in fold_histograms
        ]
        yield pa.RecordBatch.from_pylist(records)


def best_splits(
    batches: Batches, bins: int, leaf_rows: int, buds: Sequence[SplitCandidate]
) -> Iterator[pa.RecordBatch]:
    """Merge each candidate's partial histograms and yield the result with the split that most reduces variance.

    A histogram covers either the candidate's columns or all columns. A candidate without a histogram gets one by
    subtracting its sibling's from its parent's.
    """
    merged, splits = {}, []
    for batch in batches:
        for fold, _, node, non_empty, sums in zip(*batch.to_pydict().values()):
            if (fold, node) not in merged:
                merged[fold, node] = np.zeros(len(non_empty), complex)
            np.add.at(
                merged[fold, node],
                np.flatnonzero(np.frombuffer(non_empty, bool)),
                np.frombuffer(sums, complex),
            )
    for fold, node, parent, sibling, columns in buds:
        if (fold, parent) in merged and (fold, node) not in merged:
            merged[fold, node] = merged[fold, parent] - merged[fold, sibling]
        if (fold, node) in merged:
            histogram = merged[fold, node].reshape(-1, bins)
            split = _find_best_split(
                histogram[columns] if len(histogram) > len(columns) else histogram,
                columns,
                leaf_rows,
            )
            splits.append(
                {
                    "fold": fold,
                    "node": node,
                    **split,
                    **_encode_sparse_histogram(histogram),
                }
            )
    if splits:
        yield pa.RecordBatch.from_pylist(splits)


def _find_best_split(
    histogram: np.ndarray, columns: np.ndarray, leaf_rows: int
) -> dict[str, float]:
    left = histogram.cumsum(axis=1)
    right = left[0, -1] - left
    num_rows = left[0, -1].imag
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            left.imag
            * right.imag
            * (
                (left.real / left.imag - right.real / right.imag)
                * _QUANTIZATION_STEP
                / num_rows
            )
            ** 2
        )
    gains[np.minimum(left.imag, right.imag) < leaf_rows] = 0
    best = column_idx, split_bin = divmod(int(gains.argmax()), histogram.shape[1])
    return {
        "feature": int(columns[column_idx]),
        "cut": split_bin,
        "gain": gains[best],
        "fewer_left": 2 * left.imag[best] < num_rows,
    }


def leaf_totals(
    batches: Batches, kind: np.dtype, trees: Mapping[int, PartialTree]
) -> Iterator[pa.RecordBatch]:
    """Aggregate the row count, residual sum and sum of squared residuals per fold, role and leaf.

    Residuals are split into ``coarse`` and ``fine`` components, each of which sums exactly.
    """
    for rows, bin_matrix in _unpack_batches(batches, kind):
        for fold, tree in trees.items():
            roles = np.where(
                _subsample_mask(rows["draw"], tree), LEARNED_FROM, NOT_DRAWN
            )
            roles[rows["fold"] == fold] = HELD_OUT
            group_ids = roles * len(tree.nodes) + _leaf_indices(tree.nodes, bin_matrix)
            residuals = rows["residuals"][:, fold - 1].copy()
            coarse = np.rint(residuals / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
            fine = (
                np.rint((residuals - coarse) / _QUANTIZATION_STEP**2)
                * _QUANTIZATION_STEP**2
            )
            non_empty = np.flatnonzero(np.bincount(group_ids))
            row_stats = {
                "rows": None,
                "coarse": coarse,
                "fine": fine,
                "squares": residuals**2,
            }
            sums = {
                name: np.bincount(group_ids, weights)[non_empty]
                for name, weights in row_stats.items()
            }
            role, node = np.divmod(non_empty, len(tree.nodes))
            yield pa.record_batch(
                {
                    "fold": np.full(len(non_empty), fold),
                    "role": role,
                    "node": node,
                    **sums,
                }
            )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
