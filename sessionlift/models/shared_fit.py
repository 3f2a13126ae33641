"""Train the trees of all folds together, with one pass over the binned rows per tree level.

Tasks aggregate residuals per fold, node and bin, a shuffle merges each node's histograms, and only the best split is
collected to the driver. Splits and leaves follow the rules of the folds' MLlib estimators, and the trees are converted
to MLlib models. Row and column sampling differs from MLlib's, and all folds use the same bins.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack
from functools import partial

import numpy as np
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Row

from sessionlift.models import histograms
from sessionlift.models.binning import BinnedRows
from sessionlift.models.chunks import TreeChunk, run_folds_concurrently
from sessionlift.models.histograms import (
    HELD_OUT,
    LEARNED_FROM,
    NODE_DTYPE,
    NOT_DRAWN,
    ROLES,
    SplitCandidate,
    PartialTree,
)
from sessionlift.models.trees import build_mllib_model, extract_trees
from sessionlift.session import using_settings
from sessionlift.storage.scratch import cached, materialize

# Limits histograms to 128 MiB per task. Larger levels take multiple passes.
_BINS_PER_PASS = 2**23
_ROUNDS_PER_CHECKPOINT = 8
# From this column sampling rate up, aggregating all columns of the smaller sibling is cheaper than aggregating the
# sampled columns of both siblings.
_DENSE_COLUMN_SHARE = 0.25
_HISTOGRAM_SCHEMA = "filled binary, totals binary"
_SPLIT_SCHEMA = (
    "fold long, node long, feature long, cut long, gain double, fewer_left boolean"
)
# Each task reads one whole file, a few blocks at a time. The query plans are fixed, so AQE is disabled.
_BLOCK_READ_CONF = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.sql.adaptive.enabled": "false",
}


class SharedFit:
    """Fits all folds together, using per-fold ``estimators`` that differ only in seed and minimum gain.

    ``checkpoint_step`` is the step of a :func:`~sessionlift.storage.scratch.rolling_scope`, in which residuals are
    periodically materialized.
    """

    def __init__(
        self,
        binned: BinnedRows,
        estimators: Mapping[int, GBTRegressor],
        checkpoint_step: Callable[[], AbstractContextManager[None]],
    ) -> None:
        self._spark = binned.blocks.sparkSession
        self._binned = binned
        self._learners = estimators
        self._rules = next(iter(estimators.values()))
        self._step = checkpoint_step
        self._rounds = dict.fromkeys(estimators, 0)
        self._stored = binned.blocks
        self._since_stored: list[Mapping[int, np.ndarray]] = []

    def grow(
        self, wanted: Mapping[int, int], with_train_errors: bool
    ) -> dict[int, TreeChunk]:
        """Train ``wanted[fold]`` additional trees for each given fold and return them as one chunk per fold."""
        trees = defaultdict(list)
        valid_errors = defaultdict(list)
        train_errors = defaultdict(list)
        for round_idx in range(max(wanted.values())):
            with using_settings(self._spark, _BLOCK_READ_CONF), cached(
                self._residuals()
            ) as blocks_df:
                partial_trees = self._branch(
                    blocks_df,
                    [fold for fold, rounds in wanted.items() if round_idx < rounds],
                )
                leaf_stats = self._leaf_totals(blocks_df, partial_trees)
            for fold, fold_stats in leaf_stats.items():
                nodes = self._valued(
                    fold, partial_trees[fold].nodes, fold_stats[LEARNED_FROM]
                )
                trees[fold].append(_to_depth_first_order(nodes))
                if fold_stats[HELD_OUT].any():
                    valid_errors[fold].append(_error(nodes, fold_stats[HELD_OUT]))
                if with_train_errors:
                    train_errors[fold].append(
                        _error(nodes, fold_stats[LEARNED_FROM] + fold_stats[NOT_DRAWN])
                    )
            self._add_round({fold: trees[fold][-1] for fold in partial_trees})

        def build_chunk(fold: int) -> TreeChunk:
            model = build_mllib_model(
                self._spark, self._learners[fold], trees[fold], len(self._binned.edges)
            )
            return TreeChunk(model, valid_errors[fold], train_errors[fold])

        return dict(
            zip(wanted, run_folds_concurrently(self._spark, build_chunk, wanted))
        )

    def take_up(self, chunks: Mapping[int, TreeChunk]) -> Mapping[int, TreeChunk]:
        """Resume from chunks that an interrupted fit trained on the same rows."""
        trees = dict(
            zip(
                chunks,
                run_folds_concurrently(
                    self._spark,
                    lambda fold: extract_trees(self._spark, chunks[fold].trees),
                    chunks,
                ),
            )
        )
        bin_by_split = {
            (feature_idx, edge): split_bin
            for feature_idx, edges in enumerate(self._binned.edges)
            for split_bin, edge in enumerate(edges)
        }
        for round_idx in range(max(map(len, trees.values()))):
            round_trees = {
                fold: fold_trees[round_idx]
                for fold, fold_trees in trees.items()
                if round_idx < len(fold_trees)
            }
            for nodes in round_trees.values():
                nodes["cut"] = [
                    bin_by_split.get(split, -1)
                    for split in nodes[["feature", "threshold"]].tolist()
                ]
                if (nodes["cut"][_split_node_indices(nodes)] < 0).any():
                    raise ValueError(
                        "The stopped fit had other bins; start it again instead of resuming it"
                    )
            self._add_round(round_trees)
        return chunks

    def _residuals(self) -> DataFrame:
        pending_trees = [
            entry for round_trees in self._since_stored for entry in round_trees.items()
        ]
        subtract_predictions = partial(
            histograms.less_outputs, kind=self._binned.kind, trees=pending_trees
        )
        return (
            self._stored.mapInArrow(subtract_predictions, self._stored.schema)
            if pending_trees
            else self._stored
        )

    def _add_round(self, trees: Mapping[int, np.ndarray]) -> None:
        self._rounds |= {fold: self._rounds[fold] + 1 for fold in trees}
        self._since_stored.append(trees)
        if len(self._since_stored) == _ROUNDS_PER_CHECKPOINT:
            with using_settings(self._spark, _BLOCK_READ_CONF), self._step():
                self._stored, self._since_stored = materialize(self._residuals()), []

    def _scale(self, fold: int) -> int:
        """Return the target scale: MLlib fits its first tree to the label and later trees to twice the residual."""
        return 2 if self._rounds[fold] else 1

    def _branch(
        self, blocks_df: DataFrame, folds: Sequence[int]
    ) -> dict[int, PartialTree]:
        """Find the splits of each fold's next tree, level by level."""
        seeds = {
            fold: self._learners[fold].getSeed() + self._rounds[fold] for fold in folds
        }
        trees = {
            fold: PartialTree(_leaves(0, 1), seed, self._rules.getSubsamplingRate())
            for fold, seed in seeds.items()
        }
        rngs = {fold: np.random.default_rng(seed) for fold, seed in seeds.items()}
        num_features = len(self._binned.edges)
        num_sampled = math.ceil(
            float(self._rules.getFeatureSubsetStrategy()) * num_features
        )

        def sample_columns(fold: int) -> np.ndarray:
            return np.sort(
                rngs[fold].choice(num_features, num_sampled, replace=False)
            ).astype(np.min_scalar_type(num_features))

        candidates = [
            SplitCandidate(fold, 0, 0, None, sample_columns(fold)) for fold in folds
        ]
        parent_histograms = None
        with ExitStack() as cache_stack:
            for _ in range(self._rules.getMaxDepth()):
                if not candidates:
                    break
                (splits, parent_histograms), candidates = (
                    self._level(
                        blocks_df, trees, candidates, parent_histograms, cache_stack
                    ),
                    [],
                )
                for fold, node, feature, split_bin, gain, left_is_smaller in sorted(
                    splits
                ):
                    if (
                        gain <= 0
                        or gain * self._scale(fold) ** 2
                        < self._learners[fold].getMinInfoGain()
                    ):
                        continue
                    nodes = np.concatenate(
                        [trees[fold].nodes, _leaves(len(trees[fold].nodes), 2)]
                    )
                    left, right = len(nodes) - 2, len(nodes) - 1
                    nodes[["feature", "cut", "left", "right"]][node] = (
                        feature,
                        split_bin,
                        left,
                        right,
                    )
                    nodes["threshold"][node] = self._binned.edges[feature][split_bin]
                    trees[fold] = trees[fold]._replace(nodes=nodes)
                    candidates.append(
                        SplitCandidate(
                            fold,
                            left,
                            node,
                            None if left_is_smaller else right,
                            sample_columns(fold),
                        )
                    )
                    candidates.append(
                        SplitCandidate(
                            fold,
                            right,
                            node,
                            left if left_is_smaller else None,
                            sample_columns(fold),
                        )
                    )
        return trees

    def _level(
        self,
        blocks_df: DataFrame,
        trees: Mapping[int, PartialTree],
        buds: Sequence[SplitCandidate],
        parent_histograms: DataFrame | None,
        cache_stack: ExitStack,
    ) -> tuple[list[Row], DataFrame | None]:
        """Return the best split for each candidate in ``buds``, plus their histograms if the next level can reuse them.

        When nodes sample many columns anyway, all columns are aggregated. Histogram subtraction then means that only
        the smaller of two siblings needs its rows aggregated.
        """
        (_, row_dtype, edges, bins), min_leaf_rows = (
            self._binned,
            self._rules.getMinInstancesPerNode(),
        )

        def find_splits(
            to_evaluate: Sequence[SplitCandidate],
            to_aggregate: Sequence[SplitCandidate],
            precomputed_df: DataFrame | None = None,
        ) -> DataFrame:
            build_histograms = partial(
                histograms.node_histograms,
                kind=row_dtype,
                bins=bins,
                trees=trees,
                buds=to_aggregate,
            )
            select_splits = partial(
                histograms.best_splits,
                bins=bins,
                leaf_rows=min_leaf_rows,
                buds=to_evaluate,
            )
            histograms_df = blocks_df.mapInArrow(
                build_histograms,
                f"fold long, parent long, node long, {_HISTOGRAM_SCHEMA}",
            )
            histograms_df = (
                histograms_df
                if precomputed_df is None
                else histograms_df.union(precomputed_df)
            )
            by_parent_df = histograms_df.repartition(
                self._spark.sparkContext.defaultParallelism, "fold", "parent"
            )
            return by_parent_df.mapInArrow(
                select_splits, f"{_SPLIT_SCHEMA}, {_HISTOGRAM_SCHEMA}"
            )

        num_sampled = len(buds[0].columns)
        if (
            num_sampled < _DENSE_COLUMN_SHARE * len(edges)
            or len(buds) * len(edges) * bins > _BINS_PER_PASS
        ):
            batch_size = max(_BINS_PER_PASS // (num_sampled * bins), 1)
            batches = (
                buds[start : start + batch_size]
                for start in range(0, len(buds), batch_size)
            )
            return [
                split
                for batch in batches
                for split in find_splits(batch, batch)
                .drop("filled", "totals")
                .collect()
            ], None
        all_columns = np.arange(len(edges))
        to_aggregate = [
            candidate._replace(columns=all_columns)
            for candidate in buds
            if parent_histograms is None or candidate.smaller_sibling is None
        ]
        splits_df = cache_stack.enter_context(
            cached(find_splits(buds, to_aggregate, parent_histograms))
        )
        next_parent_histograms = splits_df.selectExpr(
            "fold", "node AS parent", "node", "filled", "totals"
        )
        return splits_df.drop("filled", "totals").collect(), next_parent_histograms

    def _leaf_totals(
        self, blocks_df: DataFrame, trees: Mapping[int, PartialTree]
    ) -> dict[int, np.ndarray]:
        """Return the row count, residual sum and sum of squared residuals per fold, role and leaf."""
        aggregate_leaves = partial(
            histograms.leaf_totals, kind=self._binned.kind, trees=trees
        )
        schema = "fold long, role long, node long, rows long, coarse double, fine double, squares double"
        sums_df = (
            blocks_df.mapInArrow(aggregate_leaves, schema)
            .groupBy("fold", "role", "node")
            .sum("rows", "coarse", "fine", "squares")
        )
        leaf_stats = {
            fold: np.zeros((len(ROLES), len(tree.nodes), 3))
            for fold, tree in trees.items()
        }
        for fold, role, node, num_rows, coarse, fine, squares in sums_df.collect():
            leaf_stats[fold][role, node] = num_rows, coarse + fine, squares
        return leaf_stats

    def _valued(
        self, fold: int, nodes: np.ndarray, leaf_stats: np.ndarray
    ) -> np.ndarray:
        """Return a copy of the tree with every node's statistics filled in."""
        nodes, node_stats, split_nodes = (
            nodes.copy(),
            leaf_stats * self._scale(fold) ** np.arange(3),
            _split_node_indices(nodes),
        )
        for node in split_nodes[::-1]:
            node_stats[node] = (
                node_stats[nodes["left"][node]] + node_stats[nodes["right"][node]]
            )
        nodes["rows"], sums, nodes["squares"] = node_stats.T
        nodes["prediction"] = sums / np.maximum(nodes["rows"], 1)
        nodes["weight"] = self._rules.getStepSize() if self._rounds[fold] else 1.0
        left = nodes[nodes["left"][split_nodes]]
        right = nodes[nodes["right"][split_nodes]]
        scaled_diff = (left["prediction"] - right["prediction"]) / nodes["rows"][
            split_nodes
        ]
        nodes["gain"][split_nodes] = left["rows"] * right["rows"] * scaled_diff**2
        return nodes


def _leaves(first_index: int, count: int) -> np.ndarray:
    nodes = np.zeros(count, NODE_DTYPE)
    nodes["left"] = nodes["right"] = range(first_index, first_index + count)
    return nodes


def _split_node_indices(nodes: np.ndarray) -> np.ndarray:
    return np.flatnonzero(nodes["left"] != nodes["right"])


def _to_depth_first_order(nodes: np.ndarray) -> np.ndarray:
    """Reorder the nodes into MLlib's pre-order layout, where each split is followed by its left child."""
    order = []
    stack = [0]
    children = nodes[["right", "left"]].tolist()
    while stack:
        order.append(node := stack.pop())
        stack += [child for child in children[node] if child != node]
    ordered = nodes[order]
    new_indices = np.argsort(order)
    ordered["left"], ordered["right"] = (
        new_indices[ordered["left"]],
        new_indices[ordered["right"]],
    )
    return ordered


def _error(nodes: np.ndarray, leaf_stats: np.ndarray) -> float:
    """Compute the RMSE after applying a tree, from per-leaf residual statistics."""
    (counts, sums, squares), outputs = (
        leaf_stats.T,
        nodes["weight"] * nodes["prediction"],
    )
    return math.sqrt(
        max((squares - 2 * outputs * sums + counts * outputs**2).sum(), 0)
        / counts.sum()
    )
