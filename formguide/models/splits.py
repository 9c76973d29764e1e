"""A structured array format for tree splits, and its conversion to MLlib's saved node format.

Nodes are numbered from 1, and the children of node ``n`` are ``2n`` and ``2n + 1``. Class
statistics (tallies) are complex numbers, weight + row_count * 1j.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from formguide.models.binning import BINS, CLASSES

# Pickle this module by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows up to and including ``bin`` go left. ``sides`` holds both children's per-class tallies.
SPLIT_DTYPE = np.dtype(
    [
        ("tree", np.int64),
        ("node", np.int64),
        ("feature", np.int32),
        ("bin", np.int32),
        ("gain", float),
        ("sides", complex, (2, CLASSES)),
    ]
)

_NODE_BITS = 32


def _keys(splits: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return splits["tree"] << _NODE_BITS | nodes


def _prune_redundant_splits(splits: np.ndarray) -> np.ndarray:
    """Drop splits whose leaves all predict the same class. Input must be sorted by tree and node."""
    parents = _keys(splits, splits["node"]).searchsorted(
        _keys(splits, splits["node"] >> 1)
    )
    left_class, right_class = splits["sides"].real.argmax(axis=2).T
    is_required = np.zeros(len(splits), bool)
    frontier = np.flatnonzero(left_class != right_class)
    while len(frontier):
        is_required[frontier] = True
        frontier = parents[frontier][~is_required[parents[frontier]]]
    return splits[is_required]


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.r_[0, lengths.cumsum()].astype(np.int32), values)


def _to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def to_mllib_nodes(splits: np.ndarray, thresholds: list[list[float]]) -> pa.Table:
    """Convert splits to an MLlib node table, merging sibling leaves that predict the same class.

    ``splits`` must include every root. A node whose split has no positive ``gain`` becomes a leaf.
    """
    splits = splits[_keys(splits, splits["node"]).argsort()]
    roots = splits[splits["node"] == 1]
    internal = _prune_redundant_splits(splits[splits["gain"] > 0])
    left_keys = _keys(internal, 2 * internal["node"])
    keys = np.r_[_keys(roots, roots["node"]), left_keys, left_keys + 1]
    order = keys.argsort()
    tallies = np.concatenate(
        [roots["sides"].sum(axis=1), *internal["sides"].swapaxes(0, 1)]
    )
    keys, tallies = keys[order], tallies[order]
    tree_ids = keys >> _NODE_BITS
    internal_indices = keys.searchsorted(_keys(internal, internal["node"]))
    node_ids = (np.arange(len(keys)) - tree_ids.searchsorted(tree_ids)).astype(np.int32)

    def scatter_internal(values: np.ndarray, leaf_value: int = -1) -> np.ndarray:
        column = np.full(len(keys), leaf_value, values.dtype)
        column[internal_indices] = values
        return column

    weights = tallies.real
    left_ids = node_ids[keys.searchsorted(left_keys)]
    total = weights.sum(axis=1, keepdims=True)
    probabilities = np.divide(
        weights, total, out=np.zeros(weights.shape), where=total > 0
    )
    padded_thresholds = np.array(
        [[*edges, *[np.inf] * (BINS - len(edges))] for edges in thresholds]
    )
    nodes = _to_struct_array(
        id=node_ids,
        prediction=weights.argmax(axis=1).astype(float),
        impurity=(probabilities * (1 - probabilities)).sum(axis=1),
        impurityStats=_to_list_array(weights.ravel(), np.full(len(keys), CLASSES)),
        rawCount=tallies.imag.sum(axis=1).astype(np.int64),
        gain=scatter_internal(internal["gain"] / total[internal_indices, 0]),
        leftChild=scatter_internal(left_ids),
        rightChild=scatter_internal(left_ids + 1),
        split=_to_struct_array(
            featureIndex=scatter_internal(internal["feature"]),
            leftCategoriesOrThreshold=_to_list_array(
                padded_thresholds[internal["feature"], internal["bin"]],
                scatter_internal(np.ones(len(internal), int), 0),
            ),
            numCategories=np.full(len(keys), -1, np.int32),
        ),
    )
    return pa.table({"treeID": tree_ids.astype(np.int32), "nodeData": nodes})
