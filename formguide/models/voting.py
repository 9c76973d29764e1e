"""Vectorised batch scoring of decision trees. Shallow trees use a row bitmask at each node.

Nodes are numbered from 1, and the children of node ``n`` are ``2n`` and ``2n + 1``.
"""

import sys
from collections.abc import Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of (tree, row) pairs to score at once, sized to fit in the CPU cache.
_SCORING_BATCH_SIZE = 80_000


def places_at(level: int, goes_right: np.ndarray, size: int) -> np.ndarray:
    """Return the index within ``level`` of the node that each of ``size`` rows reaches.

    ``goes_right`` holds a packed bitmask for each node above that level, marking the rows that
    would take its right branch.
    """
    node_indices = np.zeros(size, np.min_scalar_type((1 << level) - 1))
    node_masks = np.full_like(goes_right[:1], 255)
    for depth in range(level):
        right_masks = node_masks & goes_right[1 << depth : 2 << depth]
        node_indices += node_indices + np.unpackbits(
            np.bitwise_or.reduce(right_masks), count=size
        )
        if depth + 1 < level:
            node_masks = np.concatenate(
                [node_masks ^ right_masks, right_masks], axis=1
            ).reshape(2 << depth, -1)
    return node_indices


class TreeScorer(Protocol):
    """Interface for tree ensembles that score a batch of rows."""

    def votes(self, columns: np.ndarray) -> np.ndarray:
        """Return scores of shape (classes, rows) for input of shape (features, rows)."""


class LinkedTrees:
    """A saved MLlib forest as node-indexed arrays. A leaf's child pointers both refer to itself."""

    def __init__(self, model_data: pa.Table):
        nodes = model_data.flatten().flatten()
        nodes = nodes.rename_columns(
            [name.rpartition(".")[2] for name in nodes.column_names]
        )
        nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
        indices = np.arange(len(nodes), dtype=np.int32)
        node_ids = nodes["id"].to_numpy()
        child_ids = np.stack(
            [nodes[side].to_numpy() for side in ("leftChild", "rightChild")]
        )
        is_internal = child_ids[0] >= 0
        self.roots = indices[node_ids == 0]
        self.children = np.where(
            is_internal, indices - node_ids + child_ids, indices
        ).T.copy()
        self.features = np.maximum(nodes["featureIndex"].to_numpy(), 0)
        self.thresholds = np.zeros(len(nodes))
        self.thresholds[is_internal] = pc.list_flatten(
            nodes["leftCategoriesOrThreshold"]
        ).to_numpy()
        weights = (
            pc.list_flatten(nodes["impurityStats"]).to_numpy().reshape(len(nodes), -1)
        )
        total = weights.sum(axis=1, keepdims=True)
        self.shares = np.divide(
            weights, total, out=np.zeros(weights.shape), where=total > 0
        )

    def votes(self, columns: np.ndarray) -> np.ndarray:
        """Sum class probabilities over all trees, mapping (features, rows) to (classes, rows)."""
        num_rows = columns.shape[1]
        scores = np.zeros((num_rows, self.shares.shape[1]))
        for root in self.roots:
            active_rows = np.arange(num_rows)
            node_indices = np.full(num_rows, root, np.intp)
            while len(active_rows):
                nodes = node_indices[active_rows]
                values = columns.take(
                    self.features[nodes] * np.intp(num_rows) + active_rows
                )
                next_nodes = self.children.take(
                    2 * nodes + ~(values <= self.thresholds[nodes])
                )
                node_indices[active_rows] = next_nodes
                active_rows = active_rows[next_nodes != nodes]
            scores += self.shares.take(node_indices, axis=0)
        return scores.T


class PaddedTrees:
    """A saved MLlib forest as arrays, with every tree padded to the same ``depth``."""

    def __init__(self, model_data: pa.Table, depth: int):
        trees = LinkedTrees(model_data)
        level_nodes = trees.roots[:, None]
        # Nodes are numbered from 1, so use the root as a placeholder at index 0.
        levels = [level_nodes]
        for _ in range(depth):
            levels.append(level_nodes)
            level_nodes = trees.children[level_nodes].reshape(len(level_nodes), -1)
        splits, split_indices = np.unique(
            np.stack([trees.features, trees.thresholds], axis=1).view(complex),
            return_inverse=True,
        )
        self._depth = depth
        self._classes = trees.shares.shape[1]
        self._tests = split_indices.take(np.hstack(levels)).astype(np.int32)
        self._features = splits.real.astype(int)
        self._thresholds = splits.imag
        # Pad to an even class count: NumPy gathers four values at a time faster than three.
        self._shares = np.pad(trees.shares, [(0, 0), (0, self._classes % 2)])[
            level_nodes
        ]

    def votes(self, columns: np.ndarray) -> np.ndarray:
        """Sum class probabilities over all trees, mapping (features, rows) to (classes, rows)."""
        goes_right = ~np.stack(
            [
                np.packbits(columns[f] <= threshold)
                for f, threshold in zip(self._features, self._thresholds)
            ]
        )
        num_rows = columns.shape[1]
        num_padded_rows = 8 * goes_right.shape[1]
        trees_per_batch = max(1, _SCORING_BATCH_SIZE // num_padded_rows)
        scores = np.zeros((num_rows, self._shares.shape[2]))
        for start in range(0, len(self._tests), trees_per_batch):
            tree_slice = slice(start, start + trees_per_batch)
            masks = goes_right.take(self._tests[tree_slice].T, axis=0).reshape(
                1 << self._depth, -1
            )
            leaves_by_tree = places_at(self._depth, masks, 8 * masks.shape[1]).reshape(
                -1, num_padded_rows
            )
            for leaf_probs, leaf_indices in zip(
                self._shares[tree_slice], leaves_by_tree
            ):
                scores += leaf_probs.take(leaf_indices[:num_rows], axis=0, mode="wrap")
        return scores.T[: self._classes]


def sum_class_probabilities(groves: Sequence[TreeScorer], features: Column) -> Column:
    """Score a ``features`` array, returning an array of class probabilities summed over all trees."""

    def score_batch(batch: pa.Array) -> pa.Array:
        columns = np.ascontiguousarray(
            batch.flatten().to_numpy().reshape(len(batch), -1).T
        )
        scores = sum(scorer.votes(columns) for scorer in groves)
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(scores)
        return pa.ListArray.from_arrays(offsets, scores.T.ravel())

    return F.arrow_udf(score_batch, "array<double>")(features)
