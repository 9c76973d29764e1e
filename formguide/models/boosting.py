"""Histogram-based gradient boosting. Each Spark job grows one level of every outcome's next tree.

Follows MLlib's algorithm, one-vs-rest for each outcome: the first regression tree is fitted to
labels of 1 and -1, and later trees to the log-loss gradient, scaled by the learning rate. MLlib
caches updated predictions and residuals for every row after each tree. Here, tasks recompute them
from their blocks and return only histograms.

Nodes are numbered from 1, and the children of node ``n`` are ``2n`` and ``2n + 1``.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from formguide.models.binning import BINS, CLASSES, BinnedRows
from formguide.models.voting import places_at
from formguide.runtime import checkpoint

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each histogram bin holds a row count, a sum of weights and a sum of weighted residuals.
_NUM_HISTOGRAM_STATS = 3


def _make_row_router(bins: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping a tree's splits so far to each row's node in the next level."""

    @cache
    def goes_right(feature: int, split_bin: int) -> np.ndarray:
        return np.packbits(bins[feature] > split_bin)

    def route_rows(splits: np.ndarray) -> np.ndarray:
        right_masks = np.array([goes_right(*split) for split in splits.tolist()])
        return places_at(len(splits).bit_length() - 1, right_masks, bins.shape[1])

    return route_rows


@dataclass(frozen=True)
class Boosters:
    """Boosted trees by outcome and round, with splits in ``tests`` and leaf values in ``steps``.

    A split is a feature index and the highest bin that goes to the left child.
    """

    tests: np.ndarray
    steps: np.ndarray
    thresholds: list[list[float]]

    def _margins(
        self, outcome: int, route_rows: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        trees = zip(self.tests[outcome], self.steps[outcome])
        return sum(
            leaves.take(route_rows(splits), mode="wrap") for splits, leaves in trees
        )

    def votes(self, columns: np.ndarray) -> np.ndarray:
        """Return one-vs-rest probabilities by (outcome, row) for values by (feature, row)."""
        route_rows = _make_row_router(
            np.stack(list(map(np.searchsorted, self.thresholds, columns)))
        )
        margins = np.stack(
            [self._margins(outcome, route_rows) for outcome in range(CLASSES)]
        )
        return 1 / (1 + np.exp(-2 * margins))

    def histograms(
        self, level: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a task's histograms by outcome, node, feature and bin for the next round."""
        round_idx = self.steps.shape[1]
        hist_size = BINS << level
        hist = np.zeros(
            (_NUM_HISTOGRAM_STATS, CLASSES, 1 << level, len(self.thresholds), BINS)
        )
        for block in (row for batch in batches for row in batch.to_pylist()):
            weights = np.frombuffer(block["weights"])
            cells = np.frombuffer(block["cells"], np.uint8).reshape(-1, len(weights))
            # Offset each weight by more than the total, so one sum encodes both count and weight.
            count_unit = 2.0 ** int(2 * weights.sum() + 1).bit_length()
            packed_weights = weights + count_unit
            bins = cells // CLASSES
            route_rows = _make_row_router(bins)
            for outcome in range(CLASSES):
                targets = np.where(cells[0] % CLASSES == outcome, 1.0, -1.0)
                if round_idx:
                    targets *= 4 / (
                        1 + np.exp(2 * targets * self._margins(outcome, route_rows))
                    )
                targets *= weights
                offsets = route_rows(
                    self.tests[outcome, round_idx, : 1 << level]
                ) * np.intp(BINS)
                for feature, feature_bins in enumerate(bins):
                    indices = offsets + feature_bins
                    totals = np.divmod(
                        np.bincount(indices, packed_weights, hist_size), count_unit
                    )
                    stats = np.stack(
                        [*totals, np.bincount(indices, targets, hist_size)]
                    )
                    hist[:, outcome, :, feature] += stats.reshape(
                        _NUM_HISTOGRAM_STATS, -1, BINS
                    )
        yield pa.record_batch({"sums": [hist.tobytes()]})


def _best_split(
    hist: np.ndarray, min_leaf_rows: int
) -> tuple[tuple[int, int], np.ndarray]:
    """Return a node's best split and the mean residual of each child.

    If there is no valid split, all rows go to the left child.
    """
    left = hist.cumsum(axis=2)
    counts, weights, residual_sums = np.stack([left, left[:, :, -1:] - left], axis=1)
    means = np.divide(
        residual_sums, weights, out=np.zeros(residual_sums.shape), where=weights > 0
    )
    scores = (means * residual_sums).sum(axis=0)
    gains = (scores - scores[:, -1:]) * (counts.min(axis=0) >= min_leaf_rows)
    feature, split_bin = (
        divmod(gains.argmax(), BINS) if gains.max() > 0 else (0, BINS - 1)
    )
    return (feature, split_bin), means[:, feature, split_bin]


def fit_boosters(
    binned: BinnedRows,
    num_rounds: int,
    depth: int,
    learning_rate: float,
    min_leaf_rows: int,
) -> Boosters:
    """Fit ``num_rounds`` trees per outcome, without row or feature subsampling."""
    # Cap tasks at the core count so the data collected to the driver does not grow with the input.
    num_tasks = min(
        binned.block_count, binned.blocks.sparkSession.sparkContext.defaultParallelism
    )
    blocks = checkpoint(
        binned.blocks.repartitionById(num_tasks, "block").sortWithinPartitions("block")
    )
    leaves = np.zeros((CLASSES, num_rounds, 1 << depth))
    model = Boosters(
        np.tile([0, BINS - 1], (*leaves.shape, 1)), leaves, binned.thresholds
    )
    for round_idx, level in np.ndindex(num_rounds, depth):
        build_histograms = partial(
            replace(model, steps=leaves[:, :round_idx]).histograms, level
        )
        partial_hists = blocks.mapInArrow(build_histograms, "sums binary").collect()
        hist = sum(np.frombuffer(row.sums) for row in partial_hists)
        hist = hist.reshape(_NUM_HISTOGRAM_STATS, CLASSES, 1 << level, -1, BINS)
        for outcome, node in np.ndindex(CLASSES, 1 << level):
            split, means = _best_split(hist[:, outcome, node], min_leaf_rows)
            model.tests[outcome, round_idx, (1 << level) + node] = split
            leaves[outcome, round_idx, 2 * node : 2 * node + 2] = means * (
                learning_rate if round_idx else 1
            )
    return model
