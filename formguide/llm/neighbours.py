"""Approximate nearest neighbour search by cosine similarity, using one-bit quantization.

This follows Gao and Long ("RaBitQ", 2024). Vectors are partitioned into coarse cells. Each unit
vector's residual from its cell centroid is randomly rotated and stored as sign bits. Popcounts
against a four-bit query, combined with three scalars, give an unbiased inner product estimate and
an error bound. Only vectors whose bound could put them in a query's top k are scored exactly.

The index is shuffled once, and each query is routed to the cells it probes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formguide.llm.arrays import top_k_indices_per_group
from formguide.llm.cells import Cells
from formguide.llm.frames import deduplicate_by_key
from formguide.llm.visits import visit
from formguide.operators.skew import SkewAwareLookup
from formguide.runtime import staged

_VECTORS_SCHEMA = "vec_id long, dims int, vector array<double>"
_CODES_SCHEMA = (
    f"{_VECTORS_SCHEMA}, cell long, code binary, shift float, gain float, slack float"
)
_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_IS_VALID_VECTOR = (
    "vec_id IS NOT NULL AND exists(vector, x -> x != 0)"
    " AND forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
)
_QUERY_BITS = 4
# Approximate number of values per chunk, chosen to fit in the CPU cache.
_VALUES_PER_CHUNK = 1 << 17
# Allows for rounding error in the single-precision estimates.
_ROUNDING_TOLERANCE = 1e-5


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>").alias("vector")
    valid_df = vectors.select(F.col("vec_id").cast("long"), vector).where(
        _IS_VALID_VECTOR
    )
    return deduplicate_by_key(valid_df, "vec_id").selectExpr(
        "vec_id", "size(vector) AS dims", "vector"
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Convert vectors to matrix rows, each scaled exactly by a power of two to avoid overflow."""
    matrix = pc.list_flatten(vectors).to_numpy().reshape(-1, dims)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows * rows).sum(axis=1))


def _to_unit_vectors(rows: np.ndarray) -> np.ndarray:
    return rows / _norms(rows)[:, None]


def _words(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)


def _chunk_slices(count: int, width: int) -> list[slice]:
    chunk_rows = max(1, _VALUES_PER_CHUNK // width)
    return [
        slice(start, start + chunk_rows)
        for start in range(0, max(1, count), chunk_rows)
    ]


@dataclass(frozen=True)
class _Quantizer:
    """Coarse cells and a random rotation for vectors of a given dimensionality."""

    cells: Cells
    rotation: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, cells: int, min_bits: int, seed: int
    ) -> "_Quantizer":
        num_bits = 64 * -(-max(sample.shape[1], min_bits) // 64)
        gaussian = np.random.default_rng(seed).standard_normal(
            (num_bits, sample.shape[1])
        )
        q, r = np.linalg.qr(gaussian)
        # Duplicates always match each other and would inflate the recall estimate.
        distinct = np.unique(_to_unit_vectors(sample), axis=0)
        return cls(Cells.fit(distinct, cells, seed), (q * np.sign(np.diag(r))).T)

    def encode(self, unit_vectors: np.ndarray) -> dict:
        cell_ids = self.cells.nearest(unit_vectors, 1)[:, 0]
        residuals = unit_vectors - self.cells.means[cell_ids]
        rotated = residuals @ self.rotation
        num_bits = rotated.shape[1]
        sq_norms = _norms(residuals) ** 2
        gain = sq_norms / np.maximum(np.abs(rotated).sum(axis=1), 1e-300)
        return {
            "cell": cell_ids,
            "code": [code.tobytes() for code in _words(rotated > 0)],
            "shift": np.float32((residuals * self.cells.means[cell_ids]).sum(axis=1)),
            "gain": np.float32(gain),
            "slack": np.float32(
                np.sqrt(np.maximum(num_bits * gain**2 - sq_norms, 0) / (num_bits - 1))
            ),
        }


def _apply_quantizers(
    quantizers: dict, work: Callable, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    """Split batches by dimensionality and add the columns of ``work(quantizer, unit_vectors)``."""
    for batch in batches:
        for dims in quantizers.keys() & batch["dims"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["dims"], dims))
            new_columns = work(
                quantizers[dims],
                _to_unit_vectors(_to_scaled_matrix(rows["vector"], dims)),
            )
            yield pa.record_batch(
                dict(zip(rows.column_names, rows.columns)) | new_columns
            )


class _CellShard:
    """A size-bounded shard of one cell. Call it with a batch of queries to search it."""

    def __init__(self, quantizers: dict, k: int, sigmas: float, rows: pa.RecordBatch):
        self._dims = rows["dims"][0].as_py()
        self._k = min(k, len(rows))
        self._sigmas = sigmas
        self._rotation = quantizers[self._dims].rotation
        self._centre = quantizers[self._dims].cells.means[rows["cell"][0].as_py()]
        self._ids, self._vectors = rows["vec_id"].to_numpy(), _to_scaled_matrix(
            rows["vector"], self._dims
        )
        self._norms = _norms(self._vectors)
        codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint64).reshape(
            len(rows), -1
        )
        self._codes = codes.T.copy()
        popcounts = np.bitwise_count(codes).sum(axis=1, dtype=np.float32)
        self._sign_sums = 2 * popcounts - self._rotation.shape[1]
        scalars = (rows[name].to_numpy() for name in ("shift", "gain", "slack"))
        self._shift, self._gain, self._slack = scalars

    def _estimates(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimate each query-row cosine similarity from the codes, with its standard error."""
        residuals = unit_vectors - self._centre
        rotated = np.float32(residuals @ self._rotation)
        minimum = rotated.min(axis=1, keepdims=True)
        step = np.maximum(
            np.ptp(rotated, axis=1, keepdims=True) / (2**_QUERY_BITS - 1), 1e-30
        )
        levels = np.rint((rotated - minimum) / step).astype(np.uint8)

        bit_dots = np.zeros((len(unit_vectors), len(self._ids)), np.uint32)
        for plane in reversed(range(_QUERY_BITS)):
            bit_dots <<= 1
            for query_words, code_words in zip(
                _words(levels >> plane & 1).T, self._codes
            ):
                bit_dots += np.bitwise_count(query_words[:, None] & code_words)
        sign_dots = 2 * np.float32(bit_dots) - levels.sum(
            axis=1, keepdims=True, dtype=np.float32
        )
        estimates = (
            step * sign_dots + minimum * self._sign_sums
        ) * self._gain + self._shift
        estimates += np.float32(unit_vectors @ self._centre)[:, None]

        code_error = np.float32(_norms(residuals))[:, None] * self._slack
        query_error = step * (levels.shape[1] / 12) ** 0.5 * self._gain
        return estimates, np.sqrt(code_error**2 + query_error**2)

    def _cosines(
        self, queries: np.ndarray, query_idx: np.ndarray, row: np.ndarray
    ) -> np.ndarray:
        # Sum each pair in a fixed order so that identical vectors get identical scores.
        chunks = _chunk_slices(len(row), self._dims)
        products = [
            (queries[query_idx[chunk]] * self._vectors[row[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
        return np.concatenate(products) / (
            _norms(queries)[query_idx] * self._norms[row]
        )

    def _nearest(
        self, query_ids: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        estimates, errors = self._estimates(_to_unit_vectors(queries))
        not_self = query_ids[:, None] != self._ids
        shortlist = np.argpartition(np.where(not_self, estimates, -np.inf), -self._k)[
            :, -self._k :
        ]
        query_idx = np.arange(len(queries)).repeat(self._k)
        row_idx = shortlist.ravel()
        cutoff = (
            self._cosines(queries, query_idx, row_idx)
            .reshape(-1, self._k)
            .min(axis=1, keepdims=True)
        )
        is_candidate = estimates + self._sigmas * errors >= np.float32(
            cutoff - _ROUNDING_TOLERANCE
        )
        is_candidate[query_idx, row_idx] = True
        query_idx, row_idx = np.nonzero(is_candidate & not_self)
        scores = self._cosines(queries, query_idx, row_idx)
        top_k = top_k_indices_per_group(self._k, query_idx, -scores, self._ids[row_idx])
        return query_ids[query_idx[top_k]], self._ids[row_idx[top_k]], scores[top_k]

    def __call__(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = batch["vec_id"].to_numpy()
        queries = _to_scaled_matrix(batch["vector"], self._dims)
        matches = [
            self._nearest(ids[chunk], queries[chunk])
            for chunk in _chunk_slices(len(ids), len(self._ids))
        ]
        yield pa.record_batch(
            [*map(np.concatenate, zip(*matches))], ["query_id", "vec_id", "score"]
        )


class BitIndex:
    """A one-bit quantized index over the valid rows of a ``vec_id`` and ``embedding`` table.

    A row is skipped if its id is null, or its vector is null, empty, zero, or has a null or
    non-finite component. Rows are deduplicated by id, keeping the smallest vector. Vectors are
    compared only with those of the same dimensionality. Other columns are ignored.

    Each code has one bit per dimension, and at least ``min_bits``. Cells are fitted on about
    ``sample_rows`` vectors, capped at twice that number. Each holds roughly ``cell_rows`` rows,
    sample size permitting. The index is staged in the shared directory and exposed as ``rows``.
    """

    def __init__(
        self,
        vectors: DataFrame,
        min_bits: int = 256,
        seed: int = 0,
        cell_rows: int = 1024,
        sample_rows: int = 32_768,
    ):
        valid_df = _select_valid_vectors(vectors)
        # Safe to collect: n distinct dimensionalities require n * n / 2 components in the input.
        counts = dict(valid_df.groupBy("dims").count().collect())
        hash_bucket = F.pmod(
            F.xxhash64("vec_id", F.lit(seed)), F.lit(max(1, sum(counts.values())))
        )
        sample = (
            valid_df.where(hash_bucket < sample_rows).limit(2 * sample_rows).toArrow()
        )
        self._quantizers = {}
        for dims, count in counts.items():
            matrix = _to_scaled_matrix(
                sample.filter(pc.equal(sample["dims"], dims))["vector"], dims
            )
            self._quantizers[dims] = _Quantizer.fit(
                matrix, count // cell_rows, min_bits, seed
            )
        encode = partial(_apply_quantizers, self._quantizers, _Quantizer.encode)
        self.rows = staged(valid_df.mapInArrow(encode, _CODES_SCHEMA))

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        sigmas: float = 3.0,
        cell_recall: float = 0.97,
        block_values: int = 1 << 21,
    ) -> DataFrame:
        """Return each valid query's top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The score is the exact cosine similarity. Ties go to the smaller id, and the query's own id
        is excluded. A query with fewer than ``k`` candidates returns them all, or no rows if none.

        Each query probes enough cells to reach ``cell_recall`` in a sample search, or all cells if
        it is 1. Within those cells, a neighbour is missed only if its estimate is over ``sigmas``
        standard errors too low. Cells with more than ``block_values`` components are sharded.
        """
        cell_sizes = self.rows.groupBy("dims", "cell").count()
        shard_counts = cell_sizes.withColumn(
            "lanes", F.expr(f"1 + count * dims DIV {block_values}")
        )
        cells = SkewAwareLookup(shard_counts, ["dims", "cell"])
        # Safe to collect: the sample size bounds the number of cells.
        cell_stats = cells.table.collect()
        probe_counts = {}
        for dims, quantizer in self._quantizers.items():
            row_counts = [cell["count"] for cell in cell_stats if cell.dims == dims]
            probe_counts[dims] = quantizer.cells.probes_for(
                cell_recall, row_counts, k + 1
            )

        def select_cells(quantizer: _Quantizer, unit_vectors: np.ndarray) -> dict:
            return {
                "cells": list(
                    quantizer.cells.nearest(
                        unit_vectors, probe_counts[unit_vectors.shape[1]]
                    )
                )
            }

        assign_cells = partial(_apply_quantizers, self._quantizers, select_cells)
        probes = _select_valid_vectors(queries).mapInArrow(
            assign_cells, f"{_VECTORS_SCHEMA}, cells array<long>"
        )
        query_df = cells.join_to(
            probes.withColumn("cell", F.explode("cells")).drop("cells")
        )
        query_df = query_df.withColumn(
            "lane", F.expr("explode(sequence(0L, lanes - 1))")
        )
        index_df = cells.join_to(self.rows).withColumn(
            "lane", F.pmod(F.xxhash64("vec_id"), "lanes")
        )
        shard_key = F.xxhash64("dims", "cell", "lane").alias("host")
        matches = visit(
            index_df.select(shard_key, *self.rows.columns),
            query_df.select(shard_key, "vec_id", "vector"),
            sum(cell.lanes for cell in cell_stats),
            partial(_CellShard, self._quantizers, k, sigmas),
            _MATCHES_SCHEMA,
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window)
        ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.where(F.col("rank") <= k)
