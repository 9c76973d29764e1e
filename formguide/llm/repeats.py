"""Exact substring deduplication across documents, using a bucketed suffix array.

A *window* is a substring of the minimum duplicate length. Its *anchor* is its minimizer: the short
substring with the lowest hash. Equal windows have equal anchors, so the suffix array can be
partitioned into buckets by anchor. Consecutive windows usually share an anchor and are shuffled
together as one *segment* of text.

1. Count anchors across the corpus. Segments with a unique anchor need no sorting.
2. Sort the remaining segments within each block, and send one copy of each to its bucket.
3. Sort each bucket's suffixes, which groups every window with its earliest occurrence.
4. Send the decisions back to the blocks, which remove the duplicate spans from their texts.

To avoid skew, windows with a hot anchor are bucketed by their own hashes instead.
"""

# Evaluated annotations would serialize ``DocumentBlocks`` and its storage code with every task.
from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from formguide.llm.arrays import (
    to_list_array,
    merge_spans,
    mix64,
    lengths_to_offsets,
    expand_ranges,
    to_struct_array,
)
from formguide.llm.blocks import SHUFFLE_SCHEMA, DocumentBlocks, RecordShuffle
from formguide.llm.frames import select_id_and_text
from formguide.llm.suffix_sort import sort_suffixes
from formguide.llm.tally import DistributedCounter
from formguide.llm.texts import BLOCK_BYTES, Texts
from formguide.runtime import staged, temporary_tables

_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

# ``lead`` is the anchor's offset in the first window. ``fate`` is the segment's status: duplicate
# (``_REPEATED``), unresolved (``_OPEN``), or the start offset of an equal segment in the same
# document, whose status it inherits.
_DECISION_FIELDS = [("start", np.int32), ("windows", np.int16), ("fate", np.int32)]
_SEGMENT_FIELDS = [
    *_DECISION_FIELDS,
    ("anchor", np.uint64),
    ("lead", np.int16),
    ("doc_id", np.int64),
]
_REPEATED, _OPEN = -1, -2

_WINDOWS_PER_CHUNK = 1 << 15
_SEGMENTS_PER_CHUNK = 1 << 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_windows(
    data: bytes, length: int, positions: slice | np.ndarray
) -> np.ndarray:
    """Hash the ``length`` bytes at each position. Only the high bits are well mixed."""
    count = max(0, len(data) - length + 1)
    hashes = np.uint64(0)
    for offset in [*range(0, length - 8, 8), length - 8]:
        uint64_view = np.ndarray(count, "<u8", data, offset if count else 0, strides=1)
        hashes = (
            (hashes >> np.uint64(29)) + hashes + uint64_view[positions]
        ) * _HASH_MULTIPLIER
    return hashes


def _earliest(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    buckets: np.ndarray,
    doc_ids: np.ndarray,
) -> np.ndarray:
    """Return, for each substring, the index of the equal substring with the smallest document id.

    Equal substrings must be in the same bucket.
    """
    input_order = np.lexsort((doc_ids, buckets))
    order, lcp = sort_suffixes(
        data, starts[input_order], lengths[input_order], buckets[input_order]
    )
    order = input_order[order]
    is_first = lcp < lengths[order]
    earliest = np.empty(len(order), np.int64)
    earliest[order] = order[is_first][np.cumsum(is_first) - 1]
    return earliest


class _RepeatSearch:
    """Per-task functions for the four deduplication steps."""

    def __init__(self, length: int, blocks: DocumentBlocks, hot_anchor: int):
        self.length, self.hot_anchor = length, hot_anchor
        self.anchor_bytes = 8 * max(1, length // 16)
        self.segment_bytes = 2 * length - self.anchor_bytes
        self.tally = DistributedCounter(blocks, short_keys=True)
        # Overlapping segments can be larger than their source text, so use more partitions.
        shuffle_args = 2 * blocks.count, blocks.fan_out
        self.to_buckets = RecordShuffle(
            [*_SEGMENT_FIELDS, ("block", np.int64)], *shuffle_args, self.segment_bytes
        )
        self.to_blocks = RecordShuffle(_DECISION_FIELDS, *shuffle_args)

    def _leads(self, data: bytes) -> np.ndarray:
        """Return the anchor's offset in the window at each byte, taking the leftmost on ties."""
        num_candidates = self.length - self.anchor_bytes + 1
        anchor_offsets = np.zeros(len(data) + 1, np.uint8)
        positions = np.arange(_WINDOWS_PER_CHUNK + num_candidates - 1, dtype=np.uint64)
        for start in range(0, len(data) - self.length + 1, _WINDOWS_PER_CHUNK):
            min_hashes = _hash_windows(
                data, self.anchor_bytes, slice(start, start + len(positions))
            )
            min_hashes = min_hashes & ~np.uint64(0xFFFF) | positions[: len(min_hashes)]
            covered = 1
            while step := min(covered, num_candidates - covered):
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                covered += step
            anchor_offsets[start : start + len(min_hashes)] = (
                min_hashes - positions[: len(min_hashes)]
            )
        return anchor_offsets

    def _segments(self, batch: pa.RecordBatch, texts: Texts) -> np.ndarray:
        anchor_offsets = self._leads(texts.data)
        past_last_window = np.maximum(
            texts.offsets[:-1], texts.offsets[1:] - self.length + 1
        )
        is_boundary = np.concatenate(
            [[True], anchor_offsets[1:] + 1 != anchor_offsets[:-1]]
        )
        is_boundary[texts.offsets] = is_boundary[past_last_window] = True
        boundaries = np.flatnonzero(is_boundary)
        doc_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(boundaries, texts.offsets))
        )
        has_id = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        is_valid = (boundaries[:-1] < past_last_window[doc_indices]) & has_id[
            doc_indices
        ]
        starts = boundaries[:-1][is_valid]

        segments = np.empty(len(starts), _SEGMENT_FIELDS)
        segments["start"], segments["windows"] = starts, np.diff(boundaries)[is_valid]
        segments["lead"], segments["fate"] = anchor_offsets[starts], _OPEN
        segments["anchor"] = mix64(
            _hash_windows(
                texts.data, self.anchor_bytes, starts + anchor_offsets[starts]
            )
        )
        segments["doc_id"] = (
            batch["doc_id"].fill_null(0).to_numpy()[doc_indices[is_valid]]
        )
        return segments

    def _settle(
        self, data: np.ndarray, starts: np.ndarray, segments: np.ndarray
    ) -> np.ndarray:
        """Return each segment's status, based only on exact matches within ``segments``."""
        doc_ids = segments["doc_id"]
        lengths = segments["windows"] + self.length - 1
        earliest = _earliest(data, starts, lengths, segments["anchor"], doc_ids)
        is_first = earliest == np.arange(len(segments))
        return np.select(
            [doc_ids[earliest] < doc_ids, is_first],
            [_REPEATED, _OPEN],
            starts[earliest],
        )

    def count_anchors(self, block_id: int, batch: pa.RecordBatch) -> pa.Table:
        return self.tally.ask(
            block_id, self._segments(batch, Texts.of(batch["text"]))["anchor"]
        )

    def send_segments(
        self, block_id: int, batch: pa.RecordBatch, counts: pa.Table
    ) -> pa.Table:
        texts = Texts.of(batch["text"])
        data = np.frombuffer(texts.data + bytes(self.segment_bytes), np.uint8)
        segments = self._segments(batch, texts)
        totals = self.tally.totals(counts, segments["anchor"])[:, 0]
        segments = segments.compress(totals > 1)
        totals = totals[totals > 1]
        segments["fate"] = self._settle(data, segments["start"], segments)

        is_hot = (totals > self.hot_anchor) & (segments["fate"] == _OPEN)
        if is_hot.any():
            parents, starts = expand_ranges(
                segments["start"][is_hot], segments["windows"][is_hot]
            )
            hot_windows = segments.compress(is_hot).take(parents)
            hot_windows["start"], hot_windows["windows"], hot_windows["lead"] = (
                starts,
                1,
                0,
            )
            hot_windows["anchor"] = mix64(
                _hash_windows(texts.data, self.length, starts)
            )
            hot_windows["fate"] = self._settle(data, starts, hot_windows)
            segments = np.concatenate([segments.compress(~is_hot), hot_windows])

        # Process in chunks: a text that repeats a short pattern yields a segment every few bytes.
        chunks = np.array_split(segments, 1 + len(segments) // _SEGMENTS_PER_CHUNK)
        return pa.concat_tables(self._wrap(block_id, data, chunk) for chunk in chunks)

    def _wrap(self, block_id: int, data: np.ndarray, segments: np.ndarray) -> pa.Table:
        # Resolved segments just pass through to the last step, so they share a key and omit text.
        is_unresolved = segments["fate"] == _OPEN
        passthrough_key = segments["start"][:1] + np.int64(block_id)
        shuffle_keys = np.where(
            is_unresolved, segments["anchor"], mix64(passthrough_key)
        )
        fields = {name: segments[name] for name in segments.dtype.names}
        records = self.to_buckets.records(
            shuffle_keys % self.to_buckets.places, block=block_id, **fields
        )
        records["anchor"] = shuffle_keys >> np.uint64(32)
        lengths = is_unresolved * (segments["windows"] + self.length - 1)
        records["text"] = sliding_window_view(data, self.segment_bytes)[
            segments["start"]
        ]
        records["text"] *= (
            np.arange(self.segment_bytes, dtype=np.int16) < lengths[:, None]
        )
        return self.to_buckets.send(block_id, records)

    def settle_on_the_way(self, records: np.ndarray) -> np.ndarray:
        """Mark cross-block duplicates at a shuffle relay and route them away from their bucket."""
        unresolved = np.flatnonzero(records["fate"] == _OPEN)
        data = records["text"].ravel()
        starts = unresolved * self.segment_bytes
        duplicates = unresolved[
            self._settle(data, starts, records[unresolved]) == _REPEATED
        ]
        destinations = np.unique(records["to"])
        records["to"][duplicates] = destinations[
            mix64(records["block"][duplicates]) % len(destinations)
        ]
        records["fate"][duplicates], records["text"][duplicates] = _REPEATED, 0
        return records

    def sort_buckets(self, partition_id: int, records: np.ndarray) -> pa.Table:
        segments = records.compress(records["fate"] == _OPEN)
        data = segments["text"].ravel()
        starts = np.arange(len(segments)) * self.segment_bytes
        is_duplicate = self._settle(data, starts, segments) == _REPEATED
        segments["fate"] = _REPEATED

        # Distinct segments with the same anchor may still share windows, so sort all their suffixes.
        candidates = np.flatnonzero(~is_duplicate)
        anchors = segments["anchor"][~is_duplicate]
        _, buckets, sizes = np.unique(anchors, return_inverse=True, return_counts=True)
        candidates = candidates[sizes[buckets] > 1]
        buckets = buckets[sizes[buckets] > 1]
        candidate_indices, offsets = expand_ranges(0, segments["windows"][candidates])
        parents = candidates[candidate_indices]
        doc_ids = segments["doc_id"][parents]
        lengths = np.full(len(parents), self.length)
        sub_buckets = (
            buckets[candidate_indices] * self.length
            + segments["lead"][parents]
            - offsets
        )
        has_earlier = (
            doc_ids[
                _earliest(
                    data, starts[parents] + offsets, lengths, sub_buckets, doc_ids
                )
            ]
            < doc_ids
        )
        parents = parents[has_earlier]
        offsets = offsets[has_earlier]

        shuffle = self.to_blocks
        decisions = [
            shuffle.records(
                resolved["block"],
                **{name: resolved[name] for name, _ in _DECISION_FIELDS},
            )
            for resolved in (
                records.compress(records["fate"] != _OPEN),
                segments.compress(is_duplicate),
            )
        ]
        window_starts = segments["start"][parents] + offsets
        window_decisions = shuffle.records(
            segments["block"][parents], start=window_starts, windows=1, fate=_REPEATED
        )
        return shuffle.send(
            partition_id, np.concatenate([*decisions, window_decisions])
        )

    def cut_texts(self, _: int, batch: pa.RecordBatch, messages: pa.Table) -> pa.Table:
        texts = Texts.of(batch["text"])
        decisions = self.to_blocks.open(messages)
        is_duplicate = np.zeros(len(texts.data) + 1, bool)
        duplicates = decisions.compress(decisions["fate"] == _REPEATED)
        is_duplicate[expand_ranges(duplicates["start"], duplicates["windows"])[1]] = (
            True
        )
        references = decisions.compress(decisions["fate"] != _REPEATED)
        _, copy_positions = expand_ranges(references["start"], references["windows"])
        _, source_positions = expand_ranges(references["fate"], references["windows"])
        # Two passes: a segment may reference a hot segment whose windows reference others in turn.
        for _ in range(2):
            is_duplicate[copy_positions] = is_duplicate[source_positions]

        starts, ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        doc_indices, starts, ends = merge_spans(
            texts.owners(starts), starts, ends + self.length - 1
        )
        kept_ranges = zip([0, *ends], [*starts, len(texts.data)])
        sizes = np.diff(texts.offsets)
        removed_bytes = np.bincount(doc_indices, ends - starts, len(texts)).astype(
            np.int64
        )
        kept = Texts(
            b"".join(texts.data[a:b] for a, b in kept_ranges),
            lengths_to_offsets(sizes - removed_bytes),
        )
        spans = to_struct_array(
            start=starts - texts.offsets[doc_indices],
            end=ends - texts.offsets[doc_indices],
        )
        columns = [
            batch["doc_id"],
            sizes,
            to_list_array(spans, doc_indices, len(texts)),
            kept.column(),
        ]
        return pa.table(columns, ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    hot_anchor: int = 4096,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur under a smaller ``doc_id``.

    Returns one row per document: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges (end
    exclusive) and the ``kept`` bytes. A range may split a multibyte character; use
    ``make_valid_utf8`` to convert the remaining bytes to text. Matches never span document
    boundaries and are evaluated against the original input.

    Null, empty and short texts have nothing removed, and long texts are searched in full. Rows
    with the same ``doc_id`` are not deduplicated against each other. Rows with a null id are
    excluded from matching. Other columns are ignored, and empty input gives empty output.
    ``hot_anchor`` (the count above which an anchor is a hot key) and ``block_bytes`` only control
    partitioning and do not affect the result.
    """
    if not 8 <= min_bytes <= 256:
        raise ValueError("min_bytes must be from 8 to 256.")
    blocks = DocumentBlocks(select_id_and_text(docs), block_bytes)
    search = _RepeatSearch(min_bytes, blocks, hot_anchor)
    with temporary_tables(docs.sparkSession) as materialize:
        counts = materialize(
            search.tally.answer(blocks.each(search.count_anchors, SHUFFLE_SCHEMA))
        )
        segments = blocks.each(search.send_segments, SHUFFLE_SCHEMA, counts)
        shuffled_segments = search.to_buckets.deliver(
            segments, search.settle_on_the_way
        )
        bucket_decisions = search.to_buckets.gather(
            shuffled_segments, search.sort_buckets
        )
        block_decisions = staged(search.to_blocks.deliver(bucket_decisions))
    return blocks.each(search.cut_texts, _RESULT_SCHEMA, block_decisions)
