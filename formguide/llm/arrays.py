"""NumPy and Arrow helpers shared by the operators' tasks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


def top_k_indices_per_group(
    k: int, groups: np.ndarray, *sort_keys: np.ndarray
) -> np.ndarray:
    """Return the indices of each group's first ``k`` rows by ``sort_keys``, ordered by group."""
    order = np.lexsort((*reversed(sort_keys), groups))
    groups = groups[order]
    return order[np.arange(len(order)) - np.searchsorted(groups, groups) < k]


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values of a uint64 array and the inverse indices.

    ``sort`` is much faster than ``argsort``, so each index is packed into its value's low bits. A
    stable sort then reorders the few values that differ only in those bits, in near-linear time.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    high_bits = (
        hashes << np.uint64(64 - int(hashes.max(initial=1)).bit_length()) & ~index_mask
    )
    order = (
        np.sort(high_bits | np.arange(len(hashes), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        fixup_order = np.argsort(sorted_hashes, kind="stable")
        order = order[fixup_order]
        sorted_hashes = sorted_hashes[fixup_order]
    is_start = is_run_start(sorted_hashes)
    inverse = np.empty(len(hashes), np.int64)
    inverse[order] = np.cumsum(is_start) - 1
    return sorted_hashes[is_start], inverse


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group.

    Spans must be sorted by start, and spans from different groups must not overlap.
    """
    max_ends = np.maximum.accumulate(ends)
    is_start = is_run_start(group_ids)
    is_start[1:] |= starts[1:] > max_ends[:-1]
    return group_ids[is_start], starts[is_start], max_ends[np.roll(is_start, -1)]


def bisect(
    low: np.ndarray,
    high: np.ndarray,
    is_before: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Run a vectorised binary search for the first index per range where ``is_before`` is false.

    ``is_before`` receives the indices of the active searches and the midpoint of each.
    """
    low = low.astype(np.int64)
    high = high.astype(np.int64)
    active = np.flatnonzero(low < high)
    while len(active):
        left, right = low[active], high[active]
        middle = (left + right) >> 1
        before = is_before(active, middle)
        low[active] = left = np.where(before, middle + 1, left)
        high[active] = right = np.where(before, right, middle)
        active = active[left < right]
    return low


def to_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


def to_list_array(
    values: pa.Array, group_ids: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Build an Arrow list array with one list per group. ``values`` must be sorted by group."""
    offsets = lengths_to_offsets(np.bincount(group_ids, minlength=num_groups))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
