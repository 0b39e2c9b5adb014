"""A k-d tree index over unit vectors for top-k cosine similarity search.

For unit vectors ``dot(q, x) = 1 - |q - x|^2 / 2``, so a cell can be pruned when its bounding box is
too far from the query. A global tree built from a sample partitions the vectors across the
cluster, and each task builds a local tree over the vectors it receives.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from stratafit.plans.lineage import materialize
from stratafit.plans.sizing import ceil_div
from stratafit.search.index import Index, Reach, label_vectors, sample_vectors
from stratafit.search.ranking import Ranking

MAX_CELLS = 1 << 15
SAMPLES_PER_CELL = 32
LEAF_SIZE = 512
DISTANCE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class DirectionTree(Index):
    """An array-backed k-d tree that splits on principal axes.

    Nodes are numbered from 1, and node ``n`` has children ``2n`` and ``2n + 1``.
    """

    rotation: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(
        cls, targets: DataFrame, rank: int, count: int, cell_size: int
    ) -> tuple["DirectionTree", DataFrame]:
        # Target two thirds of cell_size to leave headroom for sampling error.
        num_cells = min(ceil_div(3 * count, 2 * cell_size), MAX_CELLS)
        tree = cls.grow(
            sample_vectors(targets, rank, count, num_cells * SAMPLES_PER_CELL),
            num_cells,
        )
        return tree, materialize(
            targets.withColumn("cell", label_vectors(tree.homes, rank))
        )

    @classmethod
    def grow(cls, points: np.ndarray, num_cells: int) -> "DirectionTree":
        """Build a complete tree with at least ``num_cells`` leaves.

        Each node splits at the median of its highest-variance axis.
        """
        num_cells = 1 << (num_cells - 1).bit_length()
        centered = points - points.sum(axis=0) / max(1, len(points))
        rotation = np.linalg.eigh(centered.T @ centered)[1]
        axes = np.zeros(num_cells, dtype=np.int64)
        split_values = np.zeros(num_cells)
        points_by_node = {1: points @ rotation}
        for node in range(1, num_cells):
            node_points = points_by_node.pop(node)
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                split_values[node] = np.median(node_points[:, axes[node]])
            is_above = node_points[:, axes[node]] > split_values[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_above],
                node_points[is_above],
            )
        return cls(rotation, axes, split_values)

    def homes(self, queries: np.ndarray) -> np.ndarray:
        rotated = queries @ self.rotation
        rows = np.arange(len(queries))
        nodes = np.ones(len(queries), dtype=np.int64)
        for _ in range(len(self.cuts).bit_length() - 1):
            nodes = 2 * nodes + (rotated[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - len(self.cuts)

    def reach(self, queries: np.ndarray, min_scores: np.ndarray) -> Reach:
        """Yield each candidate leaf with the queries that may find a match in it.

        ``min_scores`` is re-read at every node, so raising it in place during iteration prunes
        the remaining subtrees.
        """
        coordinates = (queries @ self.rotation).T.copy()
        stack = [(1, {}, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, box, rows, sq_dists = stack.pop()
            max_sq_dists = 2 - 2 * min_scores[rows] + DISTANCE_TOLERANCE
            if node >= len(self.cuts):
                yield node - len(self.cuts), rows, 1 - sq_dists / max_sq_dists
                continue
            axis = self.axes[node]
            split_value = self.cuts[node]
            low, high = box.get(axis, (-np.inf, np.inf))
            x = coordinates[axis, rows]
            other_axes_sq_dists = sq_dists - (x - x.clip(low, high)) ** 2
            for child, bounds in (
                (2 * node, (low, split_value)),
                (2 * node + 1, (split_value, high)),
            ):
                child_sq_dists = other_axes_sq_dists + (x - x.clip(*bounds)) ** 2
                in_range = np.flatnonzero(child_sq_dists <= max_sq_dists)
                if len(in_range):
                    stack.append(
                        (
                            child,
                            box | {axis: bounds},
                            rows[in_range],
                            child_sq_dists[in_range],
                        )
                    )

    @classmethod
    def search(cls, ranking: Ranking) -> None:
        tree = cls.grow(ranking.targets, ceil_div(len(ranking.targets), LEAF_SIZE))
        target_rows_by_leaf = _group_rows_by_leaf(
            tree.homes(ranking.targets), len(tree.cuts)
        )
        query_leaves = tree.homes(ranking.queries)
        for leaf, rows in enumerate(_group_rows_by_leaf(query_leaves, len(tree.cuts))):
            ranking.scan(rows, target_rows_by_leaf[leaf])
        for leaf, rows, _ in tree.reach(ranking.queries, ranking.floors):
            ranking.scan(rows[query_leaves[rows] != leaf], target_rows_by_leaf[leaf])


def _group_rows_by_leaf(leaf_ids: np.ndarray, num_leaves: int) -> list[np.ndarray]:
    split_indices = np.cumsum(np.bincount(leaf_ids, minlength=num_leaves))[:-1]
    return np.split(np.argsort(leaf_ids, kind="stable"), split_indices)
