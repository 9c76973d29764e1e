"""Level-wise tree training for large datasets, with one Spark job per level across all trees.

Tasks aggregate their binned rows into per-node histograms, a shuffle by node merges them, and only
the best splits are collected on the driver. The algorithm follows MLlib: Poisson bootstrap,
per-node feature sampling, weighted Gini gain, and merging of same-class leaves. MLlib processes
each (row, tree) pair individually, while this module vectorises over blocks of rows with NumPy.

Deep trees are trained this way only until their nodes are small. Their rows are then shuffled by
node, and ``subtrees`` builds each node's subtree within a single task.

Nodes are numbered from 1, and the children of node ``n`` are ``2n`` and ``2n + 1``. Histogram
entries (tallies) are complex numbers, weight + row_count * 1j, so one sum aggregates both.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import GroupedData

from formguide.models.binning import BINS, CLASSES, BinnedRows
from formguide.models.grove_model import SHALLOW_DEPTH
from formguide.models.splits import SPLIT_DTYPE, to_mllib_nodes
from formguide.models.subtrees import build_subtree
from formguide.models.voting import places_at
from formguide.runtime import shuffle_cleanup, repartition_across_cores

# Pickle this module by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELLS = BINS * CLASSES

# A task holds the histograms of this many nodes at a time, and emits them in smaller groups.
_NODES_PER_BATCH = 4096
_NODES_PER_GROUP = 32

# The first levels have so few nodes that a joint histogram of two features fits in the CPU cache.
_MASKED_LEVELS = 4

# Bootstrap offsets are sampled from a range of this many positions per tree.
_OFFSETS_PER_TREE = 64

# A task can build the subtree of a node with this many rows in about 100 MB.
_SUBTREE_ROWS = 1_000_000

_HISTOGRAMS_SCHEMA = "tree long, first long, task long, tallies binary"
_NODE_ROWS_SCHEMA = (
    "tree long, block long, node long, cells binary, weights binary, times binary"
)


def _gather(
    values: np.ndarray, indices: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    # Indices are always in range, and NumPy's bounds check costs more than the lookup.
    return values.take(indices, out=out, mode="wrap")


class _Block:
    """A block of binned rows with a bootstrap sample for each tree.

    All trees read one sequence of Poisson counts, each from a distinct offset, so the counts are
    independent both within a tree and within a row.
    """

    def __init__(self, row: dict, trees: int, rng: np.random.Generator):
        weights = np.frombuffer(row["weights"])
        self._weights, self._size = weights, len(weights)
        self._cells = np.frombuffer(row["cells"], np.uint8).reshape(-1, self._size)
        self._above = {}
        # Reuse scratch buffers across steps to keep them in the CPU cache.
        self._indexes, self._values = np.empty((3, self._size), np.intp), np.empty(
            self._size
        )

        sample_counts = rng.poisson(1, self._size + _OFFSETS_PER_TREE * trees)
        self._offsets = rng.choice(_OFFSETS_PER_TREE * trees, trees, replace=False)
        self._draws = sample_counts.astype(float)
        self._drawn = np.flatnonzero(sample_counts)
        self._times = self._draws[self._drawn]
        # Each row adds a constant larger than the total weight, so one sum encodes count and weight.
        self._per_row = 2.0 ** int(sample_counts.sum() * weights.max()).bit_length()
        self._amounts = weights + self._per_row

    def _goes_right(self, feature: int, split_bin: int) -> np.ndarray:
        """Return a bitmask of rows above ``split_bin``, built lazily as most bins are never used."""
        if (rule := (feature, split_bin)) not in self._above:
            self._above[rule] = np.packbits(
                self._cells[feature] >= (split_bin + 1) * CLASSES
            )
        return self._above[rule]

    def _places(self, split_rules: np.ndarray, level: int) -> np.ndarray:
        goes_right = np.array(
            [self._goes_right(*rule) for rule in split_rules.tolist()]
        )
        return places_at(level, goes_right, self._size)

    def _bootstrap(
        self, tree: int, split_rules: np.ndarray, level: int
    ) -> tuple[np.ndarray, ...]:
        """Return a tree's sampled row indices, their counts and their node indices in ``level``."""
        offset = self._offsets[tree]
        start, stop = self._drawn.searchsorted([offset, offset + self._size])
        rows = np.subtract(
            self._drawn[start:stop], offset, out=self._indexes[0, : stop - start]
        )
        return (
            rows,
            self._times[start:stop],
            _gather(self._places(split_rules, level), rows),
        )

    def _masked_sums(
        self, tree: int, split_rules: np.ndarray, level: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Build histograms for few nodes by masking whole columns per node, two features per pass."""
        node_indices = self._places(split_rules, level)
        cells = self._cells[candidates[:, 0]]
        masks = (
            np.negative((node_indices == i).view(np.uint8)) for i in range(1 << level)
        )
        cells &= next(masks)
        for features, mask in zip(candidates.T[1:].tolist(), masks):
            for candidate_cells, feature in zip(cells, features):
                candidate_cells |= self._cells[feature] & mask
        sample_counts = self._draws[self._offsets[tree] :][: self._size]
        packed_weights = np.multiply(self._amounts, sample_counts, out=self._values)

        node_offsets = node_indices * np.uint16(_CELLS)
        flat_indices = self._indexes[0]
        sums = np.empty((*candidates.shape, BINS, CLASSES))
        ones = np.ones(BINS)
        for first in range(0, len(candidates), 2):
            second = min(first + 1, len(candidates) - 1)
            flat_indices[:] = (node_offsets + cells[first]) * BINS + cells[
                second
            ] // CLASSES
            joint = np.bincount(flat_indices, packed_weights, BINS * _CELLS << level)
            sums[first] = (joint.reshape(-1, BINS) @ ones).reshape(-1, BINS, CLASSES)
            sums[second] = (
                (ones @ joint.reshape(-1, BINS, _CELLS)).reshape(-1, CLASSES, BINS).mT
            )
        return sums

    def _fetched_sums(
        self, tree: int, split_rules: np.ndarray, level: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Build histograms for many nodes by gathering sampled rows' cells, one feature per pass."""
        rows, sample_counts, row_nodes = self._bootstrap(tree, split_rules, level)
        packed_weights = _gather(self._amounts, rows, self._values[: len(rows)])
        packed_weights *= sample_counts
        node_offsets = row_nodes * np.min_scalar_type(_CELLS << level).type(_CELLS)
        node_indices, flat_indices = self._indexes[1:, : len(rows)]
        node_indices[:] = row_nodes
        sums = np.empty((len(candidates), _CELLS << level))
        for candidate, features in enumerate(candidates):
            np.add(
                _gather(features * self._size, node_indices, flat_indices),
                rows,
                out=flat_indices,
            )
            flat_indices[:] = node_offsets + _gather(self._cells, flat_indices)
            sums[candidate] = np.bincount(flat_indices, packed_weights, _CELLS << level)
        return sums

    def tallies(
        self, tree: int, split_rules: np.ndarray, level: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return a tree's histograms at one level, indexed by candidate feature, node and cell.

        ``split_rules`` holds each node's split feature and the highest bin that goes left.
        """
        aggregate = self._masked_sums if level < _MASKED_LEVELS else self._fetched_sums
        sums = aggregate(tree, split_rules, level, candidates)
        tallies = np.empty(sums.shape, complex)
        counts = np.floor(sums * (1 / self._per_row))
        tallies.real, tallies.imag = sums - counts * self._per_row, counts
        return tallies.reshape(*candidates.shape, _CELLS)

    def by_node(self, tree: int, split_rules: np.ndarray, level: int) -> Iterator[dict]:
        """Yield a tree's sampled rows, grouped by node at one level."""
        rows, sample_counts, node_indices = self._bootstrap(tree, split_rules, level)
        groups = np.split(
            node_indices.argsort(kind="stable"), np.bincount(node_indices).cumsum()[:-1]
        )
        for node, indices in enumerate(groups, 1 << level):
            if node == 1 or (len(indices) and split_rules[node // 2, 1] < BINS - 1):
                yield {
                    "node": node,
                    "cells": self._cells.take(rows[indices], axis=1).tobytes(),
                    "weights": self._weights[rows[indices]].tobytes(),
                    "times": sample_counts[indices].astype(np.uint8).tobytes(),
                }


def _weighted_gini(tallies: np.ndarray) -> np.ndarray:
    """Return the Gini impurity over the last (class) axis, multiplied by the total weight."""
    weights = tallies.real
    total = weights.sum(axis=-1, keepdims=True)
    probabilities = np.divide(
        weights, total, out=np.zeros(weights.shape), where=total > 0
    )
    return (weights * (1 - probabilities)).sum(axis=-1)


@dataclass(frozen=True)
class _TreeGrower:
    """Executor-side training steps. All random values are generated on demand from the seed."""

    feature_count: int
    split_candidates: int
    leaf_rows: int
    seed: int

    def _dice(self, *purpose: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % (1 << 64), *purpose])

    def candidates(self, tree: int, level: int) -> np.ndarray:
        """Sample the candidate features for a level, with one column per node."""
        sort_keys = self._dice(0, tree, level).random((self.feature_count, 1 << level))
        return sort_keys.argsort(axis=0)[: self.split_candidates]

    def histograms(
        self, split_rules: np.ndarray, level: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a task's partial histograms per tree, indexed by candidate, node and cell."""
        blocks = {row["block"]: row for batch in batches for row in batch.to_pylist()}
        trees_per_batch = max(1, _NODES_PER_BATCH >> level)
        for start in range(0, len(split_rules) if blocks else 0, trees_per_batch):
            trees = range(len(split_rules))[start : start + trees_per_batch]
            candidates = {tree: self.candidates(tree, level) for tree in trees}
            tallies = dict.fromkeys(trees, 0)
            for block_id in sorted(blocks):
                block = _Block(
                    blocks[block_id], len(split_rules), self._dice(1, block_id)
                )
                for tree in trees:
                    tallies[tree] += block.tallies(
                        tree, split_rules[tree], level, candidates[tree]
                    )
            for tree, first_node in product(
                trees, range(0, 1 << level, _NODES_PER_GROUP)
            ):
                payload = tallies[tree][
                    :, first_node : first_node + _NODES_PER_GROUP
                ].tobytes()
                group_key = {"tree": [tree], "first": [first_node]}
                yield pa.record_batch(
                    {**group_key, "task": [min(blocks)], "tallies": [payload]}
                )

    def best_splits(self, level: int, group: pa.Table) -> np.ndarray:
        """Return each node's best split and child tallies. Zero ``gain`` means no valid split."""
        tree = group["tree"][0].as_py()
        first_node = group["first"][0].as_py()
        candidates = self.candidates(tree, level)[
            :, first_node : first_node + _NODES_PER_GROUP
        ]
        partial_histograms = group.sort_by("task")["tallies"]
        tallies = sum(
            np.frombuffer(payload.as_py(), complex) for payload in partial_histograms
        )
        tallies = tallies.reshape(*candidates.shape, BINS, CLASSES).swapaxes(0, 1)

        left = tallies.cumsum(axis=2)[:, :, :-1]
        right = tallies[:, :, :0:-1].cumsum(axis=2)[:, :, ::-1]
        gains = (
            _weighted_gini(left + right) - _weighted_gini(left) - _weighted_gini(right)
        )
        gains[
            np.minimum(left.imag.sum(axis=-1), right.imag.sum(axis=-1)) < self.leaf_rows
        ] = 0
        node_indices = np.arange(len(gains))
        best_candidates, bins = np.divmod(
            gains.reshape(len(gains), -1).argmax(axis=1), BINS - 1
        )
        splits = np.empty(len(node_indices), SPLIT_DTYPE)
        splits["tree"], splits["node"] = tree, (1 << level) + first_node + node_indices
        splits["feature"], splits["bin"] = (
            candidates[best_candidates, node_indices],
            bins,
        )
        splits["gain"] = gains[node_indices, best_candidates, bins]
        splits["sides"] = np.stack(
            [side[node_indices, best_candidates, bins] for side in (left, right)],
            axis=1,
        )
        return splits

    def node_rows(
        self, split_rules: np.ndarray, level: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each block's sampled rows, grouped by tree and node at one level."""
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = _Block(row, len(split_rules), self._dice(1, row["block"]))
            for tree, tree_rules in enumerate(split_rules):
                keys = {"tree": tree, "block": row["block"]}
                if records := [
                    keys | record for record in block.by_node(tree, tree_rules, level)
                ]:
                    yield pa.RecordBatch.from_pylist(records)

    def subtree(self, depth: int, group: pa.Table) -> np.ndarray:
        """Return all splits in one node's subtree, given its records from ``node_rows``."""
        columns = group.sort_by("block").to_pydict()
        tree = columns["tree"][0]
        node = columns["node"][0]
        cells = [np.frombuffer(chunk, np.uint8) for chunk in columns["cells"]]
        splits = build_subtree(
            np.hstack([chunk.reshape(self.feature_count, -1) for chunk in cells]),
            np.frombuffer(b"".join(columns["weights"])),
            np.frombuffer(b"".join(columns["times"]), np.uint8),
            node,
            depth,
            self.leaf_rows,
            self.split_candidates,
            self._dice(2, tree, node),
        )
        splits["tree"] = tree
        return splits


def _collect_splits(
    groups: GroupedData, find_splits: Callable[[pa.Table], np.ndarray]
) -> np.ndarray:
    """Apply ``find_splits`` to each group and collect the results on the driver."""

    def find_and_serialise(group: pa.Table) -> pa.Table:
        return pa.table({"splits": [find_splits(group).tobytes()]})

    splits_table = groups.applyInArrow(find_and_serialise, "splits binary").toArrow()
    return np.frombuffer(b"".join(splits_table["splits"].to_pylist()), SPLIT_DTYPE)


def grow_trees(
    binned: BinnedRows,
    trees: int,
    depth: int,
    leaf_rows: int,
    split_candidates: int,
    seed: int,
) -> pa.Table:
    """Train ``trees`` trees on bootstrap samples of all rows and return their MLlib node table."""
    grower = _TreeGrower(len(binned.thresholds), split_candidates, leaf_rows, seed)
    # A node without a split routes all its rows left, where they are ignored.
    split_rules = np.tile([0, BINS - 1], (trees, 1 << min(depth, SHALLOW_DEPTH), 1))
    splits = []
    nodes_are_small = binned.block_count == 1

    for level in range(depth):
        if nodes_are_small or level == SHALLOW_DEPTH:
            group_by_node = partial(
                grower.node_rows, split_rules[:, : 1 << level], level
            )
            node_rows_df = repartition_across_cores(
                binned.blocks.mapInArrow(group_by_node, _NODE_ROWS_SCHEMA),
                "tree",
                "node",
            )
            with shuffle_cleanup(node_rows_df.sparkSession):
                grow_subtree = partial(grower.subtree, depth)
                splits.append(
                    _collect_splits(node_rows_df.groupBy("tree", "node"), grow_subtree)
                )
            break
        build_histograms = partial(
            grower.histograms, split_rules[:, : 1 << level], level
        )
        node_groups = binned.blocks.mapInArrow(
            build_histograms, _HISTOGRAMS_SCHEMA
        ).groupBy("tree", "first")
        level_splits = _collect_splits(node_groups, partial(grower.best_splits, level))
        level_splits = level_splits[
            (split_rules[level_splits["tree"], level_splits["node"] // 2, 1] < BINS - 1)
            | (level == 0)
        ]
        valid = level_splits[level_splits["gain"] > 0]
        split_rules[valid["tree"], valid["node"]] = np.stack(
            [valid["feature"], valid["bin"]], axis=1
        )
        splits.append(level_splits)
        max_child_rows = valid["sides"].imag.sum(axis=2).max(initial=0)
        nodes_are_small = depth > SHALLOW_DEPTH and max_child_rows <= _SUBTREE_ROWS
    return to_mllib_nodes(np.concatenate(splits), binned.thresholds)
