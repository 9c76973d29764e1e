"""Distributed counting that gives each document block the corpus-wide counts of its keys.

A block sends each distinct key once, to the task that aggregates that key range. With many blocks
this becomes a tree aggregation: each task serves one group of blocks and requests totals from the
next level, just as a block would. A task therefore receives a bounded number of records per key,
even for hot keys, and nothing is collected or broadcast.
"""

# Evaluated annotations would serialize ``DocumentBlocks`` and its storage code with every task.
from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from formguide.llm.arrays import distinct_hashes, mix64
from formguide.llm.blocks import SHUFFLE_SCHEMA, DocumentBlocks, RecordShuffle

# A short key has this many bits in addition to those that select its partition.
_SHORT_KEY_BITS = 28


def _sum_counts_by_key(
    requests: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, each record's index into them, and the summed counts per key."""
    distinct_keys, inverse = distinct_hashes(requests["key"])
    sums = [np.bincount(inverse, column) for column in requests["counts"].T]
    return distinct_keys, inverse, np.column_stack(sums).astype(np.int64)


class DistributedCounter:
    """Count 64-bit hashes across the corpus in three steps: ``ask``, ``answer`` and ``totals``.

    A block must pass the same keys and masks to ``ask`` and ``totals``. Occurrences are counted
    overall and within each of ``subsets`` masks. ``short_keys`` truncates keys to halve the shuffle
    size. A few keys per thousand then collide, so counts may be overestimated, but they are
    consistent across blocks.
    """

    def __init__(
        self, blocks: DocumentBlocks, subsets: int = 0, short_keys: bool = False
    ):
        response_fields = [("index", np.uint32), ("counts", np.int64, (1 + subsets,))]
        self._questions = RecordShuffle(
            [("key", np.uint64), ("sender", np.int64), *response_fields]
        )
        self._answers = RecordShuffle(response_fields)
        self._blocks = blocks.count
        self._fan_out = blocks.fan_out
        self._bits = (
            min(64, _SHORT_KEY_BITS + blocks.count.bit_length()) if short_keys else 64
        )

    def ask(self, block_id: int, keys: np.ndarray, *masks: np.ndarray) -> pa.Table:
        """Return a block's local counts, serialized as requests for the shuffle."""
        distinct_keys, _, counts = self._count(keys, masks)
        return self._ask_level(
            1, block_id, int(mix64(np.array([block_id]))[0]), distinct_keys, counts
        )

    def answer(self, requests: DataFrame, level: int = 1) -> DataFrame:
        """Return responses with the totals of the keys each sender shares with other senders."""
        if self._key_ranges(level) == self._blocks:
            return self._questions.gather(requests, self._reply)

        def build_responses(
            key: tuple, request_table: pa.Table, response_table: pa.Table
        ) -> pa.Table:
            return self._reply(
                key[0].as_py(), self._questions.open(request_table), response_table
            )

        parent_responses = self.answer(
            self._questions.gather(requests, partial(self._pass_up, level)), level + 1
        )
        # Fresh column ids avoid an ambiguous self-join, as the responses derive from these requests.
        grouped_requests = requests.toDF(*requests.columns).groupBy("place")
        return grouped_requests.cogroup(parent_responses.groupBy("place")).applyInArrow(
            build_responses, SHUFFLE_SCHEMA
        )

    def totals(
        self, responses: pa.Table, keys: np.ndarray, *masks: np.ndarray
    ) -> np.ndarray:
        """Return one row per entry in ``keys``, with its count in the corpus and in each subset."""
        _, inverse, counts = self._count(keys, masks)
        self._take_over(counts, responses)
        return counts.take(inverse, axis=0)

    def frequent_keys(self, requests: DataFrame, min_count: int, level: int = 1) -> int:
        """Count the keys that occur at least ``min_count`` times in the last subset."""
        if self._key_ranges(level) < self._blocks:
            parent_requests = self._questions.gather(
                requests, partial(self._pass_up, level)
            )
            return self.frequent_keys(parent_requests, min_count, level + 1)

        def count_frequent_keys(_: int, records: np.ndarray) -> pa.Table:
            return pa.table(
                {
                    "keys": [
                        np.count_nonzero(
                            _sum_counts_by_key(records)[2][:, -1] >= min_count
                        )
                    ]
                }
            )

        counts = self._questions.gather(requests, count_frequent_keys, "keys long")
        return counts.selectExpr("zeroifnull(sum(keys))").first()[0]

    def _key_ranges(self, level: int) -> int:
        return min(self._blocks, self._fan_out**level)

    def _count(
        self, keys: np.ndarray, masks: tuple
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        distinct_keys, inverse = distinct_hashes(keys >> np.uint64(64 - self._bits))
        subset_indices = [inverse, *(inverse[mask] for mask in masks)]
        counts = [
            np.bincount(indices, minlength=len(distinct_keys))
            for indices in subset_indices
        ]
        return distinct_keys, inverse, np.column_stack(counts)

    def _ask_level(
        self,
        level: int,
        sender: int,
        group_id: int,
        keys: np.ndarray,
        counts: np.ndarray,
    ) -> pa.Table:
        num_ranges = self._key_ranges(level)
        first_partition = group_id % -(-self._blocks // num_ranges) * num_ranges
        partitions = first_partition + np.minimum(
            keys * (num_ranges / 2**self._bits), num_ranges - 1
        ).astype(np.int64)
        index = np.arange(len(keys))
        records = self._questions.records(
            partitions, key=keys, sender=sender, index=index, counts=counts
        )
        return self._questions.send(sender, records)

    def _pass_up(self, level: int, partition_id: int, requests: np.ndarray) -> pa.Table:
        keys, _, sums = _sum_counts_by_key(requests)
        return self._ask_level(
            level + 1, partition_id, partition_id // self._key_ranges(level), keys, sums
        )

    def _reply(
        self,
        partition_id: int,
        requests: np.ndarray,
        parent_responses: pa.Table | None = None,
    ) -> pa.Table:
        _, inverse, sums = _sum_counts_by_key(requests)
        if parent_responses is not None:
            self._take_over(sums, parent_responses)
        changed = np.flatnonzero(sums[inverse, 0] > requests["counts"][:, 0])
        responses = self._answers.records(
            requests["sender"][changed],
            index=requests["index"][changed],
            counts=sums[inverse[changed]],
        )
        return self._answers.send(partition_id, responses)

    def _take_over(self, counts: np.ndarray, responses: pa.Table) -> None:
        updates = self._answers.open(responses)
        counts[updates["index"]] = updates["counts"]
