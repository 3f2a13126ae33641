"""A balanced, array-backed kd-tree with vectorized batch queries."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from sessionlift.llm.arrays import lengths_to_run_ids


class KdTree(NamedTuple):
    """A kd-tree in heap layout: node 1 is the root and node n has children 2n and 2n + 1.

    Leaves are indexed from 0, left to right. An internal node routes a point to its right child if the coordinate on
    ``axes[n]`` is at least ``cuts[n]``. ``lower[n]`` and ``upper[n]`` define the bounding box of the node's points.
    """

    axes: np.ndarray
    cuts: np.ndarray
    lower: np.ndarray
    upper: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, target_leaves: int
    ) -> tuple[KdTree, list[np.ndarray]]:
        """Split at the median of the widest axis until there are at least ``target_leaves`` leaves.

        The depth is capped so that no leaf is empty. Returns the tree and the indices of the points in each leaf.
        """
        depth = min((target_leaves - 1).bit_length(), len(points).bit_length() - 1)
        order = np.arange(len(points))
        axes = np.zeros(2**depth, np.intp)
        cuts = np.zeros(2**depth)
        for num_nodes in 2 ** np.arange(depth + 1):
            offsets = np.arange(num_nodes + 1) * len(points) // num_nodes
            sorted_points = points[order]
            lower = np.minimum.reduceat(sorted_points, offsets[:-1])
            upper = np.maximum.reduceat(sorted_points, offsets[:-1])
            if num_nodes < len(axes):
                split_axes = (upper - lower).argmax(axis=1)
                node_ids = lengths_to_run_ids(np.diff(offsets))
                order = order[
                    np.lexsort((points[order, split_axes[node_ids]], node_ids))
                ]
                median_idx = order[
                    np.arange(1, 2 * num_nodes, 2) * len(points) // (2 * num_nodes)
                ]
                axes[num_nodes : 2 * num_nodes], cuts[num_nodes : 2 * num_nodes] = (
                    split_axes,
                    points[median_idx, split_axes],
                )
        return cls(axes, cuts, lower, upper).with_leaf_boxes(lower, upper), np.split(
            order, offsets[1:-1]
        )

    @property
    def leaves(self) -> int:
        """The number of leaves, which is a power of two."""
        return len(self.axes)

    def with_leaf_boxes(self, lower: np.ndarray, upper: np.ndarray) -> KdTree:
        """Return a tree with the same splits and with bounding boxes recomputed from the given leaf boxes.

        An empty leaf must have ``lower`` set to inf and ``upper`` set to -inf.
        """
        lower = np.concatenate([lower, lower])
        upper = np.concatenate([upper, upper])
        for num_nodes in self.leaves >> np.arange(1, self.leaves.bit_length()):
            for corners, merge_fn in ((lower, np.minimum), (upper, np.maximum)):
                children = corners[2 * num_nodes : 4 * num_nodes]
                corners[num_nodes : 2 * num_nodes] = merge_fn(
                    children[0::2], children[1::2]
                )
        return self._replace(lower=lower, upper=upper)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each point is routed to."""
        nodes = np.ones(len(points), np.intp)
        point_idx = np.arange(len(points))
        for _ in range(self.leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                points[point_idx, self.axes[nodes]] >= self.cuts[nodes]
            )
        return nodes - self.leaves

    def farthest(self, points: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
        """Return the squared distance from each point to the farthest corner of its node's bounding box."""
        return np.square(
            np.maximum(points - self.lower[nodes], self.upper[nodes] - points)
        ).sum(axis=1)

    def leaves_within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return point and leaf indices for every leaf whose bounding box is within a point's radius, sorted by point."""
        point_idx = np.arange(len(points))
        nodes = np.ones(len(points), np.intp)
        for level in range(self.leaves.bit_length()):
            if level:
                point_idx = point_idx.repeat(2)
                nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            query_points = points[point_idx]
            axis_distances = np.maximum(
                np.maximum(
                    self.lower[nodes] - query_points, query_points - self.upper[nodes]
                ),
                0,
            )
            in_radius = (
                np.square(axis_distances).sum(axis=1) <= squared_radii[point_idx]
            )
            point_idx = point_idx[in_radius]
            nodes = nodes[in_radius]
        return point_idx, nodes - self.leaves
