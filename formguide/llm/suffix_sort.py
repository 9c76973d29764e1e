"""Suffix sorting by mergesort, with logarithmic-time comparisons.

Polynomial prefix hashes test substring equality in constant time, so a binary search finds the
longest common prefix (LCP) of two suffixes, and the next byte determines their order. The result
is verified byte by byte. If a hash collision corrupted it, the sort is retried with another base.
"""

from collections.abc import Iterable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from formguide.llm.arrays import bisect, mix64, is_run_start, expand_ranges

_HASH_BASES = mix64(np.arange(1, 17)) | np.uint64(1)
_COMPARISON_CHUNK_SIZE = 1 << 15


class _HashedSuffixes:
    """Suffixes of one buffer, truncated to the given lengths and compared by hash."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ):
        self._data = data
        self._starts = starts
        self._lengths = lengths
        self._powers = np.full(len(data), base, np.uint64)
        np.cumprod(self._powers, out=self._powers)
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.multiply(self._powers, data, out=self._prefixes[1:])
        np.cumsum(self._prefixes, out=self._prefixes)

    def _agree(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        sums, powers = self._prefixes, self._powers
        left_hash = sums[left + length] - sums[left]
        right_hash = sums[right + length] - sums[right]
        return left_hash * powers[right] == right_hash * powers[left]

    def precede(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> np.ndarray:
        """Return whether each left suffix sorts strictly before the corresponding right suffix."""
        left = self._starts[left_indices]
        right = self._starts[right_indices]
        limit = np.minimum(self._lengths[left_indices], self._lengths[right_indices])
        lcp = bisect(
            np.where(self._agree(left, right, limit), limit, 0),
            limit,
            lambda pairs, length: self._agree(left[pairs], right[pairs], length + 1),
        )
        is_byte_smaller = self._data[left + lcp] < self._data[right + lcp]
        return np.where(
            lcp < limit, is_byte_smaller, limit < self._lengths[right_indices]
        )


def _mergesort(suffixes: _HashedSuffixes, is_bucket_start: np.ndarray) -> np.ndarray:
    """Sort each bucket with a stable bottom-up mergesort, batching merges of the same width."""
    order = np.arange(len(is_bucket_start))
    bucket_starts = np.flatnonzero(is_bucket_start)
    sizes = np.diff(bucket_starts, append=len(order))
    width = 1
    while (unfinished := sizes > width).any():
        bucket_starts = bucket_starts[unfinished]
        sizes = sizes[unfinished]
        bucket_indices, merge_indices = expand_ranges(
            0, (sizes + width - 1) // (2 * width)
        )
        midpoints = bucket_starts[bucket_indices] + (2 * merge_indices + 1) * width
        right_sizes = np.minimum(
            width, (bucket_starts + sizes)[bucket_indices] - midpoints
        )
        needs_merge = suffixes.precede(order[midpoints], order[midpoints - 1])
        _merge(suffixes, order, midpoints[needs_merge], width, right_sizes[needs_merge])
        width *= 2
    return order


def _merge(
    suffixes: _HashedSuffixes,
    order: np.ndarray,
    midpoints: np.ndarray,
    width: int,
    right_sizes: np.ndarray,
) -> None:
    """Merge in place the runs of ``width`` and ``right_sizes`` suffixes meeting at each midpoint."""
    merge_indices, right_positions = expand_ranges(midpoints, right_sizes)
    right_suffixes = order[right_positions]
    mid = midpoints[merge_indices]
    insertion_points = bisect(
        mid - width,
        mid,
        lambda i, pos: ~suffixes.precede(right_suffixes[i], order[pos]),
    )
    # The running maximum matters only after a hash collision: the result must stay a permutation.
    targets = np.maximum.accumulate(insertion_points) + right_positions - mid
    _, left_positions = expand_ranges(midpoints - width, np.full(len(midpoints), width))
    is_free = np.zeros(len(order), bool)
    is_free[left_positions] = is_free[right_positions] = True
    is_free[targets] = False
    order[is_free] = order[left_positions]
    order[targets] = right_suffixes


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the LCP length in bytes for each pair of offsets, capped at ``max_length``."""
    windows = sliding_window_view(data, max_length + 1)
    lcp = np.empty(len(left), np.int64)
    for start in range(0, len(left), _COMPARISON_CHUNK_SIZE):
        pairs = slice(start, start + _COMPARISON_CHUNK_SIZE)
        mismatches = windows[left[pairs]] != windows[right[pairs]]
        mismatches[:, max_length] = True
        lcp[pairs] = mismatches.argmax(axis=1)
    return lcp


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    buckets: np.ndarray,
    bases: Iterable[int] = _HASH_BASES,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array for the suffixes of ``data`` at ``starts``.

    Suffixes are truncated to ``lengths`` and must be grouped by bucket. Each bucket is sorted
    independently, and the sort is stable. The LCP array holds the number of leading bytes each
    sorted suffix shares with its predecessor in the same bucket.
    """
    max_length = int(lengths.max(initial=0))
    data = np.pad(data, (0, max_length + 1))
    is_bucket_start = is_run_start(buckets)
    inner_positions = np.flatnonzero(~is_bucket_start)
    for base in bases:
        order = _mergesort(
            _HashedSuffixes(data, starts, lengths, base), is_bucket_start
        )
        previous = order[inner_positions - 1]
        current = order[inner_positions]
        limit = np.minimum(lengths[previous], lengths[current])
        lcp = np.minimum(
            limit,
            _common_prefix_lengths(data, starts[previous], starts[current], max_length),
        )
        is_sorted = np.select(
            [lcp < limit, lengths[previous] != lengths[current]],
            [
                data[starts[previous] + lcp] < data[starts[current] + lcp],
                limit < lengths[current],
            ],
            previous < current,
        )
        if is_sorted.all():
            lcp_array = np.zeros(len(order), np.int64)
            lcp_array[inner_positions] = lcp
            return order, lcp_array
    raise ArithmeticError("Suffix hashes collided under every base.")
