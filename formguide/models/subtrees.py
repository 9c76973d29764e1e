"""Build the subtree of a node whose rows fit in a single task.

Deep levels have more histogram cells than rows, so it is cheaper to shuffle the rows.
"""

import sys

import numpy as np
from pyspark import cloudpickle

from formguide.models.binning import BINS, CLASSES
from formguide.models.splits import SPLIT_DTYPE

# Pickle this module by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of histograms, one per node and feature, that fit in the CPU cache.
_HISTOGRAMS_AT_ONCE = 1024


def _purity(weights: np.ndarray) -> np.ndarray:
    """Return the total weight minus the weighted Gini impurity, over the second (class) axis."""
    total = np.maximum(weights.sum(axis=1), sys.float_info.min)
    return np.einsum("bcfn,bcfn->bfn", weights, weights) / total


def _best_splits(
    sums: np.ndarray, count_scale: float, candidates: np.ndarray, min_leaf_rows: int
) -> np.ndarray:
    """Find each node's best split from ``weight + count_scale`` sums by bin, class, feature and node."""
    for bin_index in range(1, BINS):
        sums[bin_index] += sums[bin_index - 1]
    counts = np.floor(sums * (1 / count_scale))
    left = sums - counts * count_scale
    right = np.maximum(left[-1] - left, 0)
    left_counts = counts.sum(axis=1)
    purity = _purity(left) + _purity(right)
    gains = (purity - purity[-1]) * (
        np.minimum(left_counts, left_counts[-1] - left_counts) >= min_leaf_rows
    )

    node_indices = np.arange(candidates.shape[1])
    bins, best_candidates = np.divmod(
        gains.reshape(-1, len(node_indices)).argmax(axis=0), len(candidates)
    )
    best = bins, slice(None), best_candidates, node_indices
    splits = np.zeros(len(node_indices), SPLIT_DTYPE)
    splits["feature"], splits["bin"] = candidates[best_candidates, node_indices], bins
    splits["gain"] = gains[bins, best_candidates, node_indices]
    splits["sides"][:, 0] = left[best] + 1j * counts[best]
    splits["sides"][:, 1] = right[best] + 1j * (
        counts[-1, :, best_candidates, node_indices] - counts[best]
    )
    return splits


def build_subtree(
    cells: np.ndarray,
    weights: np.ndarray,
    sample_counts: np.ndarray,
    root: int,
    max_depth: int,
    min_leaf_rows: int,
    split_candidates: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the splits from node ``root`` down to the full tree's ``max_depth``.

    ``cells`` holds the node's binned rows by feature, and ``sample_counts`` their bootstrap counts.
    """
    # Each row adds a constant larger than the total weight, so one sum encodes count and weight.
    count_scale = 2.0 ** int(2 * (sample_counts * weights).sum() + 1).bit_length()
    packed_weights = sample_counts * (weights + count_scale)
    row_count = len(weights)

    def gather_cells(
        rows: np.ndarray, node_indices: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        flat_indices = (features.astype(np.intp) * row_count).take(
            node_indices, mode="wrap"
        )
        flat_indices += rows
        return cells.take(flat_indices, mode="wrap")

    all_splits = []
    stack = [(np.array([root]), np.arange(row_count), np.zeros(row_count, np.intp))]
    while stack:
        nodes, rows, node_indices = stack.pop()
        candidates = rng.random((len(cells), len(nodes))).argsort(axis=0)[
            :split_candidates
        ]
        sums = np.empty((BINS, CLASSES, *candidates.shape))
        batch_weights = packed_weights.take(rows, mode="wrap")
        for candidate, features in enumerate(candidates):
            flat_indices = gather_cells(rows, node_indices, features) * np.intp(
                len(nodes)
            )
            flat_indices += node_indices
            histogram = np.bincount(
                flat_indices, batch_weights, BINS * CLASSES * len(nodes)
            )
            sums[:, :, candidate] = histogram.reshape(BINS, CLASSES, -1)
        splits = _best_splits(sums, count_scale, candidates, min_leaf_rows)
        splits["node"], has_gain = nodes, splits["gain"] > 0
        all_splits.append(splits[has_gain | (nodes == root)])

        counts = splits["sides"].imag
        children = 2 * nodes[:, None] + [0, 1]
        can_split = (counts.sum(axis=2) >= 2 * min_leaf_rows) & (
            (counts > 0).sum(axis=2) > 1
        )
        active_children = np.flatnonzero(
            can_split & has_gain[:, None] & (children < 1 << max_depth)
        )
        if not len(active_children):
            continue
        thresholds = (
            ((splits["bin"] + 1) * CLASSES)
            .astype(np.uint8)
            .take(node_indices, mode="wrap")
        )
        child_indices = 2 * node_indices + (
            gather_cells(rows, node_indices, splits["feature"]) >= thresholds
        )
        batch_size = max(1, _HISTOGRAMS_AT_ONCE // len(candidates))
        for batch in np.split(
            active_children, range(batch_size, len(active_children), batch_size)
        ):
            child_to_batch_index = np.full(children.size, -1)
            child_to_batch_index[batch] = np.arange(len(batch))
            next_node_indices = child_to_batch_index.take(child_indices, mode="wrap")
            selected = np.flatnonzero(next_node_indices >= 0)
            stack.append(
                (
                    children.take(batch),
                    rows.take(selected),
                    next_node_indices.take(selected),
                )
            )
    return np.concatenate(all_splits)
