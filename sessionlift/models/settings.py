"""Hyperparameters, presets for the shipped models, and their mapping to MLlib parameters."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.ml.regression import GBTRegressor

Overrides = Mapping[str, Mapping[str, float]]

_MLLIB_MAX_DEPTH = 30


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for gradient-boosted trees with squared-error loss.

    MLlib grows trees level by level, samples columns per node, and has no L1 or L2 regularization. It also starts
    from a first tree at full weight instead of from the mean, so even a few rounds produce a usable model.
    """

    rate: float = 0.01
    max_rounds: int = 10_000
    patience: int = 200
    tree_depth: int | None = None
    leaves: int | None = None
    row_share: float = 1.0
    column_share: float = 1.0
    level_share: float = 1.0
    leaf_rows: int = 1
    child_weight: float = 0.0
    split_gain: float = 0.0
    bins: int = 64

    def __post_init__(self) -> None:
        if self.max_rounds < 1 or self.patience < 1:
            raise ValueError("max_rounds and patience must be at least 1")

    def limited(self, max_rounds: int | None) -> TreeSettings:
        """Return these settings with a lower round limit, or unchanged if ``max_rounds`` is ``None``."""
        if max_rounds is not None and max_rounds > self.max_rounds:
            raise ValueError(
                f"At most {self.max_rounds} rounds are allowed, not {max_rounds}"
            )
        return self if max_rounds is None else replace(self, max_rounds=max_rounds)

    @property
    def depth(self) -> int:
        """The maximum depth. MLlib has no leaf limit, so this defaults to the smallest depth that fits ``leaves``."""
        if self.tree_depth is not None:
            return self.tree_depth
        return (
            _MLLIB_MAX_DEPTH
            if self.leaves is None
            else math.ceil(math.log2(self.leaves))
        )

    def estimator(self, num_rows: int, seed: int) -> GBTRegressor:
        """Build the estimator for a training set of ``num_rows`` rows with ``features`` and ``label`` columns."""
        return GBTRegressor(
            lossType="squared",
            maxIter=self.max_rounds,
            # MLlib fits trees to twice the residual, so the step size is half the learning rate.
            stepSize=self.rate / 2,
            maxDepth=self.depth,
            maxBins=self.bins,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=repr(float(self.column_share * self.level_share)),
            # Under squared error, a leaf's weight equals its row count.
            minInstancesPerNode=max(1, self.leaf_rows, math.ceil(self.child_weight)),
            # MLlib measures gain per row, so this matches the threshold at the root and is less strict below it.
            minInfoGain=max(self.split_gain, 0.0) / num_rows,
            seed=seed,
        )


@dataclass(frozen=True)
class TwoLevelPreset:
    """Hyperparameters for a session model and the visitor model stacked on it."""

    name: str
    session: TreeSettings
    visitor: TreeSettings
    folds: int = 10

    def adjusted(
        self, max_rounds: int | None, overrides: Overrides | None = None
    ) -> TwoLevelPreset:
        """Return the preset with a lower round limit at both levels and any ``overrides``, such as tuned values."""
        settings_by_level = {
            "session": self.session.limited(max_rounds),
            "visitor": self.visitor.limited(max_rounds),
        }
        for level, level_overrides in (overrides or {}).items():
            settings_by_level[level] = replace(
                settings_by_level[level], **level_overrides
            )
        return replace(self, **settings_by_level)


# Tuned hyperparameters for the three shipped models.
LEAFWISE_PRESET = TwoLevelPreset(
    "leafwise",
    session=TreeSettings(
        tree_depth=8,
        leaves=64,
        column_share=0.769,
        leaf_rows=45,
        child_weight=44,
        split_gain=0.153,
    ),
    visitor=TreeSettings(
        tree_depth=8,
        leaves=36,
        column_share=0.174,
        leaf_rows=9,
        child_weight=15,
        split_gain=0.631,
    ),
)
DEPTHWISE_PRESET = TwoLevelPreset(
    "depthwise",
    session=TreeSettings(
        tree_depth=6,
        row_share=0.976,
        column_share=0.921,
        level_share=0.604,
        child_weight=19,
        split_gain=0.479,
    ),
    visitor=TreeSettings(
        tree_depth=7,
        row_share=0.740,
        column_share=0.699,
        level_share=0.306,
        child_weight=0.142,
        split_gain=0.463,
    ),
)
SINGLE_LEVEL_SETTINGS = TreeSettings(
    rate=0.03, max_rounds=1_000, patience=50, leaves=31, column_share=0.9, leaf_rows=20
)
