"""Generate token set signatures so that any two sets meeting a Jaccard threshold share one.

This is the partitioned k-wise prefix filter of Wang et al. ("Local Similarity Search for
Unstructured Text", 2016). Tokens are sorted by ascending document frequency and assigned to
frequency classes. Each class 1 token is a signature by itself. In class k, where a single token
would match too many sets, every combination of k tokens is a signature. To limit the number of
combinations, each class is hash-partitioned and only tokens in the same partition are combined.

Two sets can share k - 1 tokens in a partition without sharing a signature. The prefix is therefore
extended until, excluding those tokens, it holds one more than a similar set can be missing.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from formguide.llm.arrays import mix64, is_run_start, expand_ranges


@dataclass(frozen=True)
class PrefixFilter:
    """A k-wise prefix filter. ``class_limits`` caps the document frequency of class 1, 2, etc."""

    threshold: Fraction
    class_limits: tuple[int, ...] = (32, 4096)

    def may_lack(self, size: int) -> int:
        """Return the maximum number of a set's tokens that can be missing from a similar set."""
        return size - math.ceil(self.threshold * size)

    def classes(self, frequencies: np.ndarray) -> np.ndarray:
        """Map document frequencies to token classes."""
        return np.searchsorted(self.class_limits, frequencies) + 1

    def _lane_counts(self, size: int) -> set[int]:
        """Return the partition counts to index a set under. A pair uses its smaller set's count.

        Counts are low enough that the prefix fits within the set; zero means single tokens only.
        """
        partition_overhead = sum(range(len(self.class_limits) + 1))
        levels = range((size - self.may_lack(size)).bit_length() - 1, size.bit_length())
        return {
            int(self.threshold * 2**level / (partition_overhead + 1))
            for level in levels
        }

    def signatures(
        self, size: int, tokens: np.ndarray, classes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's distinct signatures and the size bound (*reach*) of each.

        ``tokens`` must be in global order and exclude those unique to this set, which sort first.
        A signature's reach is the maximum size of a similar set that shares no earlier signature.
        """
        num_unshared = size - len(tokens)
        class_results = [
            result
            for num_partitions in self._lane_counts(size)
            for result in _prefix_signatures(
                tokens, classes, num_partitions, self.may_lack(size) - num_unshared
            )
        ]
        signatures, num_missing = (
            np.concatenate(column) for column in zip(*class_results)
        )
        order = np.lexsort((num_missing, signatures))
        best = order[is_run_start(signatures[order])]
        num, den = self.threshold.as_integer_ratio()
        return (
            signatures[best],
            (len(tokens) - num_missing[best]) * (num + den) // num - size,
        )


def _prefix_signatures(
    tokens: np.ndarray, classes: np.ndarray, num_partitions: int, max_missing: int
):
    """Yield each class's prefix signatures and, for each signature, the number of earlier tokens
    that must be missing from a set that shares no earlier signature."""
    if not num_partitions or classes[max_missing] == 1:
        yield tokens[: max_missing + 1], np.arange(max_missing + 1)
        return
    partition_ids = classes * num_partitions + (
        tokens % np.uint64(num_partitions)
    ).astype(np.int64)
    order = np.argsort(partition_ids, kind="stable")
    partition_ids = partition_ids[order]
    ranks = np.arange(len(partition_ids)) - np.searchsorted(
        partition_ids, partition_ids
    )
    completes_signature = np.empty(len(partition_ids), bool)
    completes_signature[order] = ranks >= classes[order] - 1
    num_missing = (np.cumsum(completes_signature) - completes_signature)[order]
    tokens = tokens[order]
    classes = classes[order]
    in_prefix = num_missing <= max_missing
    for k in range(1, classes[-1] + 1):
        last_idx = token_idx = np.flatnonzero(in_prefix & (classes == k))
        signatures = tokens[last_idx]
        for _ in range(k - 1):
            parents, token_idx = expand_ranges(
                token_idx - ranks[token_idx], ranks[token_idx]
            )
            last_idx = last_idx[parents]
            signatures = mix64(signatures)[parents] + tokens[token_idx]
        yield signatures, num_missing[last_idx]
