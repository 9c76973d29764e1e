"""Labelled integer vectors, stored as Parquet blocks in Hilbert-curve order, with zone maps.

The curve preserves locality, so each block's bounding box (its min and max in each dimension) is
small. Interval arithmetic on that box bounds the inner product of any vector with all of the
block's rows, without reading them.

A label with enough rows to fill several blocks gets its own *layer*, which is sorted along the
curve separately. All other labels share one layer. A search filtered by label can then skip the
other layers even when bounding boxes prune nothing, as with uniformly distributed high-dimensional
vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.llm.arrays import expand_ranges
from formguide.llm.hilbert import hilbert_keys
from formguide.operators.skew import build_key_filter, lookup_join
from formguide.runtime import Materialiser

_BLOCKS_SCHEMA = "rows binary, zone array<long>"
# The curve uses the highest-variance dimensions, on a grid six standard deviations wide in each.
_CURVE_AXES = 64
_CURVE_BITS = 256
_MAX_AXIS_BITS = 16
_GRID_DEVIATIONS = 6
_SHELF_BYTES = 4 << 20
_MIN_LAYER_BLOCKS = 8


@dataclass(frozen=True)
class Space:
    """Per-dimension mean and standard deviation, and the largest absolute component value."""

    means: np.ndarray
    deviations: np.ndarray
    largest: int

    @classmethod
    def of(cls, points: DataFrame) -> "Space":
        """Compute statistics for the ``point`` column. Inner products must fit in 62 bits."""
        agg_exprs = ("avg(col)", "stddev_pop(col)", "max(abs(double(col)))")
        dim_stats = (
            points.select(F.posexplode("point"))
            .groupBy("pos")
            .agg(*map(F.expr, agg_exprs))
        )
        _, means, stddevs, max_abs = np.array(
            sorted(dim_stats.collect()) or [(0, 0, 0, 0)]
        ).T
        if len(means) * int(max_abs.max()) ** 2 >= 2**62:
            raise ValueError(
                "The components are too large for exact scores. Lower the scale."
            )
        return cls(means, stddevs, int(max_abs.max()))

    @property
    def row_fields(self) -> list[tuple]:
        """NumPy fields of a stored row. Components use the smallest integer type that fits."""
        point_field = (
            "point",
            np.min_scalar_type(-self.largest - 1),
            (len(self.means),),
        )
        return [("vec_id", np.int64), ("label", np.int64), point_field]

    @property
    def exact_type(self) -> type:
        """The fastest dtype that represents all inner products exactly."""
        return np.float64 if len(self.means) * self.largest**2 < 2**53 else np.int64

    def matrix(self, points: pa.ListArray) -> np.ndarray:
        """Return a matrix with one row per point, zero-padding short vectors."""
        lengths = points.value_lengths().to_numpy()
        matrix = np.zeros((len(points), len(self.means)), np.int64)
        matrix[expand_ranges(np.zeros_like(lengths), lengths)] = (
            points.flatten().to_numpy()
        )
        return matrix

    def curve_places(self, points: pa.Array) -> pa.Array:
        """Return a binary Hilbert-curve sort key for each point."""
        axes = np.argsort(-self.deviations, kind="stable")[:_CURVE_AXES]
        bits = min(_CURVE_BITS // len(axes), _MAX_AXIS_BITS)
        widths = np.maximum(_GRID_DEVIATIONS * self.deviations[axes], 1)
        normalised = (self.matrix(points)[:, axes] - self.means[axes]) / widths + 0.5
        keys = hilbert_keys(np.clip(normalised * 2**bits, 0, 2**bits - 1), bits)
        return pa.array([key.tobytes() for key in keys], pa.binary())

    def rows(self, block: bytes) -> np.ndarray:
        """Deserialise a stored block into a structured array."""
        return np.frombuffer(block, [*self.row_fields, ("marked", bool)])


@dataclass(frozen=True)
class Zones:
    """Zone maps for a set of blocks: each block's min and max label and its bounding box."""

    least_labels: np.ndarray
    most_labels: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, values: pa.Array, space: Space) -> "Zones":
        """Build zone maps from the blocks' flattened ``zone`` arrays."""
        mins, maxs = (
            values.to_numpy().reshape(-1, 2, 1 + len(space.means)).transpose(1, 0, 2)
        )
        corners = (corner[:, 1:].T.astype(space.exact_type) for corner in (mins, maxs))
        return cls(mins[:, 0], maxs[:, 0], *corners)

    def score_bounds(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper inner-product bounds for each point and bounding box."""
        pos = np.maximum(points, 0)
        neg = np.minimum(points, 0)
        return pos @ self.lows + neg @ self.highs, pos @ self.highs + neg @ self.lows


def _build_blocks(
    space: Space, block_rows: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.zeros(len(batch), space.rows(b"").dtype)
        rows["point"] = space.matrix(batch["point"])
        for name in ("vec_id", "label", "marked"):
            rows[name] = batch[name].to_numpy(zero_copy_only=False)
        starts = np.arange(0, len(rows), block_rows)
        values = np.column_stack([rows["label"], rows["point"]])
        zones = np.hstack(
            [ufunc.reduceat(values, starts) for ufunc in (np.minimum, np.maximum)]
        )
        blocks = [rows[start : start + block_rows].tobytes() for start in starts]
        yield pa.record_batch({"rows": blocks, "zone": list(zones)})


class HilbertBlocks:
    """Rows of ``vec_id``, ``label``, ``point`` and ``marked``, in blocks of up to ``block_rows``.

    The stored ``table`` has one row per ``block``, with its ``rows`` and its ``zone``. ``shelf``
    groups consecutive blocks totalling a few megabytes, and ``file`` identifies a range partition
    of the curve.
    """

    def __init__(self, points: DataFrame, block_rows: int, store: Materialiser):
        self.space = space = Space.of(points)

        def compute_curve_keys(batch: pa.Array) -> pa.Array:
            return space.curve_places(batch)

        label_counts = points.groupBy("label").count()
        large_labels = label_counts.where(
            F.col("count") >= _MIN_LAYER_BLOCKS * block_rows
        )
        layered = lookup_join(
            points, large_labels.selectExpr("label", "label AS layer"), ["label"]
        )
        keyed = layered.withColumn(
            "place", F.arrow_udf(compute_curve_keys, "binary")("point")
        )
        # Include the id in the sort key so that even duplicate vectors spread across files.
        sort_cols = ["layer", "place", "label", "vec_id"]
        sorted_df = keyed.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        to_blocks = partial(_build_blocks, space, block_rows)
        blocks = sorted_df.select(points.columns).mapInArrow(to_blocks, _BLOCKS_SCHEMA)
        id_cols = {
            "block": F.monotonically_increasing_id(),
            "file": F.spark_partition_id(),
        }
        stored = store(blocks.withColumns(id_cols), "file")
        blocks_per_shelf = max(
            1, _SHELF_BYTES // (block_rows * space.rows(b"").itemsize)
        )
        self.table = stored.withColumn("shelf", F.expr(f"block DIV {blocks_per_shelf}"))
        self.count, self.shelves = self.table.agg(
            F.count("*"), F.count_distinct("shelf")
        ).first()

    def read(self, keys: DataFrame) -> DataFrame:
        """Read the blocks matching ``file`` and ``block`` in ``keys``, pruning all other files."""
        # Safe to collect: there are no more files than shuffle partitions.
        files = [row.file for row in keys.select("file").distinct().collect()]
        return build_key_filter(keys.select("block"))(
            self.table.where(F.col("file").isin(files))
        )
