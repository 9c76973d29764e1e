"""Bin-pack document pieces into fixed-capacity sequences.

Uses Sum of Squares (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006).
Let N(g) be the number of open sequences with room for exactly g more tokens. Each piece is placed
to minimise the sum of N(g) squared. This keeps gaps of every size available, so later pieces can
find an exact fit. Gaps that remain at the end are wasted space, so the least full sequences are
reopened and their pieces are repacked.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.llm.frames import pack_passthrough_columns, unpack_with_results
from formguide.llm.texts import limit_arrow_batch_bytes
from formguide.runtime import checkpoint

_SEAL_FRACTION_PER_PASS = 0.25
_PIECES_PER_BATCH = 1000


def pack_by_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Pack pieces in the given order and return their bin ids and offsets.

    A bin's id is the index of its first piece. Ties go to the tightest fit, with a new bin last.
    """
    # Full and unopened bins are not counted, so the first and last entries stay zero.
    gap_counts = np.zeros(capacity + 1, np.int64)
    bins_by_gap: list[list[int]] = [[] for _ in gap_counts]
    bin_ids, offsets = [], []
    for piece_idx, length in enumerate(lengths):
        cost_deltas = (
            2 * (gap_counts[: capacity + 1 - length] - gap_counts[length:]) + 2
        )
        cost_deltas[0] -= 1
        cost_deltas[-1] -= 1
        cost_deltas[:-1][gap_counts[length:-1] == 0] = cost_deltas[-1] + 1
        new_gap = int(cost_deltas.argmin())
        gap, bin_id = new_gap + length, piece_idx
        if gap < capacity:
            bin_id = bins_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if new_gap:
            bins_by_gap[new_gap].append(bin_id)
            gap_counts[new_gap] += 1
        bin_ids.append(bin_id)
        offsets.append(capacity - gap)
    return bin_ids, offsets


def pack_group(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Run ``pack_by_sum_of_squares`` in passes that seal the fullest bins and repack the rest.

    Returns two rows, bin ids and offsets, from the pass that used the fewest bins.
    """
    placements = np.zeros((2, len(lengths)), np.int64)
    pending = np.arange(len(lengths))
    best = placements.copy()
    while len(pending):
        bin_ids, offsets = pack_by_sum_of_squares(lengths[pending].tolist(), capacity)
        placements[:, pending] = pending[bin_ids], offsets
        if np.count_nonzero(placements[1] == 0) <= np.count_nonzero(best[1] == 0):
            best = placements.copy()
        sizes = np.bincount(bin_ids, lengths[pending])
        pending = pending[
            sizes[bin_ids] < np.quantile(sizes[sizes > 0], 1 - _SEAL_FRACTION_PER_PASS)
        ]
    return best


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, group_pieces: int = 20_000
) -> DataFrame:
    """Pack pieces contiguously by ``length``, adding ``sequence_id`` and ``offset`` columns.

    Pieces that fill a sequence skip the shuffle. The rest are hash-partitioned evenly into groups
    of about ``group_pieces``, regardless of their values, and each group is packed longest first.

    Duplicate rows are all packed. A length that is null or outside 1 to ``capacity`` raises an
    error. Input columns are preserved, except that existing ``sequence_id`` and ``offset`` columns
    are overwritten. Empty input yields empty output.
    """
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(
        F.raise_error(f"The length of a piece must be from 1 to {capacity}.")
    )
    with limit_arrow_batch_bytes(pieces.sparkSession):
        df = checkpoint(
            pack_passthrough_columns(
                pieces, length=length, row=F.monotonically_increasing_id()
            )
        )
    partial_df = df.where(F.col("length") < capacity)
    full_df = df.where(F.col("length") == capacity).selectExpr(
        "carried", "row AS first", "0L AS at"
    )

    def assign_sequences(group: pa.Table) -> pa.Table:
        # Keep the pieces in input order, as sorting them would copy all their token ids.
        lengths = group["length"].to_numpy()
        row_ids = group["row"].to_numpy()
        order = np.lexsort((row_ids, -lengths))
        bin_ids, offsets = pack_group(lengths[order], capacity)[:, np.argsort(order)]
        result = pa.table(
            {"carried": group["carried"], "first": row_ids[order][bin_ids]}
        )
        result = result.append_column("at", pa.array(offsets))
        return pa.Table.from_batches(result.to_batches(_PIECES_PER_BATCH))

    num_groups = 1 + partial_df.count() // group_pieces
    grouped = partial_df.withColumn(
        "group", F.pmod(F.xxhash64("row"), F.lit(num_groups))
    ).groupBy("group")
    packed = grouped.applyInArrow(assign_sequences, full_df.schema).union(full_df)
    return unpack_with_results(packed, sequence_id=F.col("first"), offset=F.col("at"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )
