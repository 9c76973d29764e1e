"""Test token pieces against full-text tokenization, and sequence packing against its definition."""

import random
from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from tokenizers import Tokenizer

from formguide.llm.inputs import default_tokenizer
from formguide.llm.packing import (
    assemble_sequences,
    pack_pieces,
    pack_by_sum_of_squares,
)
from formguide.llm.tokens import tokenize_into_pieces
from tests.llm.support import (
    read_input_rows,
    to_sorted_tuples,
    make_edge_case_documents,
    make_random_text,
    table,
)


def brute_force_pieces(docs, capacity):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range(len(token_ids), 0, -capacity)[::-1]
        for piece_idx, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_idx, start, end - start, token_ids[start:end].tobytes()


def sequence_sizes(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, size = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and size <= capacity
        yield size


@for_all(st.lists(st.integers(1, 9), max_size=60))
def test_each_bin_assignment_minimizes_sum_of_squares(lengths):
    def sum_of_squares(gaps):
        return sum(
            count**2 for count in Counter(gap for gap in gaps.values() if gap).values()
        )

    gaps = {}
    for piece_idx, (length, assigned_bin, offset) in enumerate(
        zip(lengths, *pack_by_sum_of_squares(lengths, 9))
    ):
        candidates = {
            bin_id: gap
            for bin_id, gap in {**gaps, piece_idx: 9}.items()
            if gap >= length
        }
        min_cost = min(
            (sum_of_squares({**gaps, bin_id: gap - length}), gap)
            for bin_id, gap in candidates.items()
        )
        gaps[assigned_bin] = candidates[assigned_bin] - length
        assert (
            sum_of_squares(gaps),
            candidates[assigned_bin],
        ) == min_cost and offset == 9 - candidates[assigned_bin]


def test_piece_token_ids_match_full_text_tokenization(spark):
    rng = random.Random(7)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "\xa0",
        " ",
        "\x85",
        "\x1c",
        "'s",
        "'",
        "a",
        "É",
        "雪",
    ]
    fragments += ["12", ".", "😀", "<|endoftext|>"]
    docs = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(50)))) for n in range(600)
    ]
    docs += make_edge_case_documents() + [
        (700, "a" + " a" * 30),
        (701, "a" + " a" * 31),
    ]
    actual = tokenize_into_pieces(
        table(spark, docs), default_tokenizer(), capacity=32
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(brute_force_pieces(docs, 32))


def test_packed_sequences_preserve_every_piece(spark):
    docs = (
        [(n, make_random_text(n, n % 40)) for n in range(200)]
        + [(1, "same")] * 50
        + make_edge_case_documents()[:-1]
    )
    pieces_df = tokenize_into_pieces(
        table(spark, docs), default_tokenizer(), capacity=64
    )
    conflicting_columns_df = pieces_df.selectExpr("*", "'x' AS row", "'x' AS offset")
    packed_df = pack_pieces(conflicting_columns_df, 64, group_pieces=100)
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert to_sorted_tuples(row[:5] for row in rows) == to_sorted_tuples(
        brute_force_pieces(docs, 64)
    )
    assert sorted(sequence_sizes(rows, 64)) == sorted(
        len(token_bytes) // 4 for token_bytes in sequences.values()
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(table(spark, []), default_tokenizer())
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", ["0", "9", "int(NULL)"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(SparkRuntimeException, match="from 1 to 8"):
        pack_pieces(spark.range(1).selectExpr(f"{length} AS length"), 8)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_pieces(
            table(spark, []),
            default_tokenizer().replace("byte_bpe_50k", "word_bpe_49k"),
        )
