"""Quantile binning of training rows, storing each feature value as a one-byte bin index."""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.config import OUTCOMES
from formguide.runtime import checkpoint

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches the default maxBins of MLlib's trees.
BINS = 32
CLASSES = len(OUTCOMES)

# Maximum number of values per feature in a partition's quantile summary.
_SUMMARY_VALUES = 512

# A task emits one set of histograms regardless of its block count, and uses about 2 MB per block.
_BLOCKS_PER_TASK = 8
_MOST_BLOCKS_PER_TASK = 32

# Sub-forests are trained concurrently, so beyond this many tasks each, larger tasks are cheaper.
_TARGET_TASKS = 6


@dataclass(frozen=True)
class BinnedRows:
    """A binned training set: one ``blocks`` row per partition, and per-feature ``thresholds``.

    Each block has an id, its rows' ``weights``, and their ``cells`` in feature-major order. A cell
    is ``bin * CLASSES + label``, where a value's bin is the number of thresholds below it.
    """

    blocks: DataFrame
    thresholds: list[list[float]]
    block_count: int


def _to_feature_major_matrix(rows: pa.RecordBatch) -> np.ndarray:
    return rows["features"].flatten().to_numpy().reshape(len(rows), -1).T


def _quantile_indices(counts: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the last index of each equal-frequency bin.

    If ``counts`` has at most ``num_bins`` entries, return every index.
    """
    if len(counts) <= num_bins:
        return np.arange(len(counts))
    ranks = np.cumsum(counts)
    return np.unique(
        np.searchsorted(ranks * num_bins, ranks[-1] * np.arange(1, num_bins + 1))
    )


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's quantile values for a partition, with the row count of each interval."""
    if not (buffered := list(batches)):
        return
    for feature, column in enumerate(
        _to_feature_major_matrix(pa.concat_batches(buffered))
    ):
        values, counts = np.unique(column, return_counts=True)
        idx = _quantile_indices(counts, _SUMMARY_VALUES)
        bin_counts = np.diff(np.cumsum(counts)[idx], prepend=0)
        yield pa.record_batch(
            {"feature": [feature], "values": [values[idx]], "counts": [bin_counts]}
        )


def _thresholds(summaries: pa.Table) -> pa.Table:
    """Compute one feature's bin thresholds as midpoints between adjacent values."""
    all_values, counts = (
        summaries[c].combine_chunks().flatten() for c in ("values", "counts")
    )
    values, inverse = np.unique(all_values.to_numpy(), return_inverse=True)
    idx = _quantile_indices(np.bincount(inverse, counts.to_numpy()), BINS)[:-1]
    midpoints = (values[idx] + values[idx + 1]) / 2
    thresholds = np.where(midpoints < values[idx + 1], midpoints, values[idx])
    return pa.table({"feature": summaries["feature"][:1], "thresholds": [thresholds]})


def bin_rows(examples: DataFrame, partitions: int) -> BinnedRows:
    """Bin rows of ``features``, ``label`` and ``weight``. Each partition must fit in memory."""
    rows = examples.select(
        F.spark_partition_id().alias("block"),
        "features",
        F.col("label").cast("byte"),
        "weight",
    )
    thresholds_df = (
        rows.mapInArrow(
            _summarise, "feature long, values array<double>, counts array<long>"
        )
        .groupBy("feature")
        .applyInArrow(_thresholds, "feature long, thresholds array<double>")
    )
    thresholds = [row.thresholds for row in sorted(thresholds_df.collect())]

    def encode_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered := list(batches)):
            return
        block = pa.concat_batches(buffered)
        bins = np.stack(
            [
                np.searchsorted(*pair)
                for pair in zip(thresholds, _to_feature_major_matrix(block))
            ]
        )
        cells = (bins * CLASSES + block["label"].to_numpy()).astype(np.uint8).tobytes()
        weights = block["weight"].to_numpy().tobytes()
        yield pa.record_batch(
            {"block": block["block"][:1], "cells": [cells], "weights": [weights]}
        )

    blocks = rows.mapInArrow(encode_block, "block int, cells binary, weights binary")
    num_tasks = min(math.ceil(partitions / _BLOCKS_PER_TASK), _TARGET_TASKS)
    num_tasks = max(num_tasks, math.ceil(partitions / _MOST_BLOCKS_PER_TASK))
    return BinnedRows(
        checkpoint(blocks.repartitionById(num_tasks, "block")), thresholds, partitions
    )
