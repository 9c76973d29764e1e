"""Test suffix sorting and substring deduplication against a naive sort and a full window index."""

import hashlib
import random
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from formguide.llm.repeats import remove_repeats
from formguide.llm.suffix_sort import sort_suffixes
from tests.llm.support import (
    read_input_rows,
    to_sorted_tuples,
    make_edge_case_documents,
    make_random_text,
    table,
)


def build_sorted_suffixes(text: bytes, num_buckets: int = 1, **options):
    starts = np.arange(len(text))
    bucket_ids = starts * num_buckets // max(1, len(text))
    data = np.frombuffer(text, np.uint8)
    return bucket_ids, *sort_suffixes(
        data, starts, len(text) - starts, bucket_ids, **options
    )


def remove_repeats_brute_force(docs, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[start : start + length], doc_id)
    for doc_id, data in encoded_docs:
        removed_mask = [False] * len(data)
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + length]] < doc_id
            ):
                removed_mask[start : start + length] = [True] * length
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield doc_id, len(data), [
            (run[0], run[-1] + 1) for run in removed_runs
        ], kept_bytes


def assert_matches_brute_force(spark, docs, length, **options):
    rows = remove_repeats(table(spark, docs), length, **options).collect()
    actual = [
        (*row[:2], [tuple(span) for span in row.removed], bytes(row.kept))
        for row in rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        remove_repeats_brute_force(docs, length)
    )


@settings(deadline=None)
@for_all(st.text("ab\x00", max_size=70), st.integers(1, 4))
def test_sorts_suffixes_and_computes_lcp_within_buckets(text, num_buckets):
    text = text.encode()
    bucket_ids, suffix_array, lcp_array = build_sorted_suffixes(text, num_buckets)
    assert list(suffix_array) == sorted(
        range(len(text)), key=lambda start: (bucket_ids[start], text[start:])
    )
    for previous, current, lcp in zip(suffix_array, suffix_array[1:], lcp_array[1:]):
        expected_lcp = len(commonprefix([text[previous:], text[current:]]))
        assert lcp == (
            expected_lcp if bucket_ids[previous] == bucket_ids[current] else 0
        )


def test_detects_hash_collision_and_retries_with_next_base():
    # With base 1, all anagrams collide.
    text = b"baab abba baba abab"
    with pytest.raises(ArithmeticError):
        build_sorted_suffixes(text, bases=[1])
    _, suffix_array, _ = build_sorted_suffixes(text, bases=[1, 1_000_003])
    assert list(suffix_array) == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_default_minimum_repeat_length_is_50_bytes(spark):
    passage = "".join(map(chr, range(65, 115)))
    docs = [
        (1, passage),
        (2, f"<{passage}>"),
        (3, f"({passage[:49]})"),
        (4, passage * 2),
    ]
    docs += [(5, passage[:25]), (6, passage[25:])]
    actual = {
        row.doc_id: row.kept.decode()
        for row in remove_repeats(table(spark, docs)).collect()
    }
    assert actual == {**dict(docs), 2: "<>", 4: ""}


@pytest.mark.parametrize("options", [{}, {"hot_anchor": 3, "block_bytes": 3000}])
def test_duplicates_shared_passages_and_edge_case_rows(spark, options):
    rng = random.Random(1)
    passages = [make_random_text(seed, 25) for seed in range(6)]

    def combine_random_passages(seed: int) -> str:
        parts = rng.choices([*passages, make_random_text(seed, 9)], k=3)
        return " ".join(part[rng.randrange(30) :] for part in parts)

    docs = [
        (doc_id, combine_random_passages(doc_id))
        for doc_id in rng.sample(range(100, 900), 150)
    ]
    docs += [
        (950, "a" * 3000),
        (951, "b" + "a" * 140_000),
        (952, "abc" * 500),
        (953, "cab" * 40),
    ]
    assert_matches_brute_force(spark, docs + make_edge_case_documents(), 50, **options)


def test_short_repeats_in_random_text(spark):
    rng = random.Random(2)
    docs = [
        (rng.randrange(60), "".join(rng.choices("ab", k=rng.randrange(90))))
        for _ in range(90)
    ]
    assert_matches_brute_force(spark, docs, 13, hot_anchor=25, block_bytes=500)


@pytest.mark.parametrize("docs", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_empty_input_or_documents_shorter_than_window(spark, docs):
    assert_matches_brute_force(spark, docs, 50)
