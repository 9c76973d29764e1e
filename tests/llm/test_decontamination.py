"""Test benchmark matching against a brute-force scan of every document-item pair."""

import hashlib
import random
import re

import pytest

from formguide.llm.decontamination import drop_contaminated, find_benchmark_matches
from tests.llm.support import (
    read_input_rows,
    to_sorted_tuples,
    make_edge_case_documents,
    make_random_text,
    table,
)
from tests.support import get_physical_plan


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_maximal_matches(text, items, window):
    words, matches = tokenize_words(text), set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        for start, word in enumerate(words):
            for item_start in (
                pos for pos, item_word in enumerate(item_words) if item_word == word
            ):
                if (
                    start
                    and item_start
                    and words[start - 1] == item_words[item_start - 1]
                ):
                    continue
                max_length = min(len(words) - start, len(item_words) - item_start)
                length = next(
                    (
                        n
                        for n in range(max_length)
                        if words[start + n] != item_words[item_start + n]
                    ),
                    max_length,
                )
                if length >= min(window, len(item_words)):
                    matches.add((start, length, item_id and str(item_id), item_start))
    return matches


def get_longest_match_per_item(matches):
    shortest_first = sorted(matches, key=lambda match: (match[1], -match[3], -match[0]))
    return {match[2]: match for match in shortest_first}.values()


def assert_matches_brute_force(spark, docs, items, window, **options):
    benchmark_df = table(spark, items, "item_id")
    rows = find_benchmark_matches(
        table(spark, docs), benchmark_df, window, **options
    ).collect()
    assert to_sorted_tuples(row[:2] for row in rows) == to_sorted_tuples(docs)
    for row in rows:
        expected = find_maximal_matches(row.text, items, window)
        assert to_sorted_tuples(row.matches) == to_sorted_tuples(
            get_longest_match_per_item(expected)
        )
        assert row.n_words == len(tokenize_words(row.text))
        assert row.n_hit == len(
            {start + n for start, length, *_ in expected for n in range(length)}
        )
        assert row.longest_match == max((match[1] for match in expected), default=0)
        assert row.found == "found"


@pytest.mark.parametrize("options", [{}, {"part_bytes": 250}])
def test_overlapping_and_periodic_matches(spark, monkeypatch, options):
    monkeypatch.setattr("formguide.llm.decontamination._SUFFIXES_AT_ONCE", 200)
    rng = random.Random(5)

    def make_text(word_limit):
        return " ".join(rng.choices(["a", "B", "b,", "é"], k=rng.randrange(word_limit)))

    items = [(item_id, make_text(25)) for item_id in range(1, 14)] + [
        (20, "a " * 30),
        (21, "a b " * 9),
    ]
    docs = [(doc_id, make_text(60)) for doc_id in range(40)] + [
        (50, "a " * 300),
        (51, "b a " * 40),
    ]
    assert_matches_brute_force(spark, docs, items, 5, **options)


def test_edge_case_rows_in_documents_and_benchmark(spark):
    excerpt = " ".join(make_random_text(905, 30_000).split()[29_000:29_040])
    items = [
        (1, excerpt),
        (1, excerpt),
        (2, None),
        (3, "?!"),
        (None, make_random_text(902, 12)),
        (4, "X"),
    ]
    items += [(5, " ".join([*make_random_text(901, 9).split(), "elsewhere"]))]
    assert_matches_brute_force(spark, make_edge_case_documents(), items, 10)


def test_matches_do_not_cross_document_boundaries(spark):
    assert_matches_brute_force(
        spark, [(n, "a b") for n in range(30)], [(1, "a b a b")], 10
    )


def test_prompt_shared_by_many_items_and_repeated_in_document(spark):
    prompt = "Read the question below and answer it with one single letter"
    items = [(item_id, f"{prompt} q{item_id}") for item_id in range(4000)]
    docs = [
        (1, f"{prompt} and so on " * 4000 + items[7][1]),
        (2, " ".join(dict(items).values())),
    ]
    docs_df = table(spark, docs)
    benchmark_df = table(spark, items, "item_id")
    repeated_prompt_row, all_items_row = sorted(
        find_benchmark_matches(docs_df, benchmark_df).collect()
    )
    expected = [
        (14 * 4000, 12, "7", 0) if n == 7 else (0, 11, str(n), 0) for n in range(4000)
    ]
    assert (repeated_prompt_row.n_hit, repeated_prompt_row.matches) == (
        11 * 4000 + 12,
        sorted(expected),
    )
    assert all_items_row.matches == [(12 * n, 12, str(n), 0) for n in range(4000)]
    assert drop_contaminated(docs_df, benchmark_df).isEmpty()


@pytest.mark.parametrize(
    ("part_bytes", "has_join"), [(8 << 20, False), (500_000, True)]
)
def test_large_benchmark_does_not_materialize_text_between_passes(
    spark, part_bytes, has_join
):
    benchmark_df = spark.range(45_000).selectExpr(
        "id AS item_id", "'item number ' || id AS text"
    )
    docs_df = table(spark, [(n, f"see item number {9000 * n}") for n in range(7)])
    clean_df = drop_contaminated(docs_df, benchmark_df, part_bytes=part_bytes)
    assert sorted(row.doc_id for row in clean_df.collect()) == [5, 6]
    assert ("Join" in get_physical_plan(clean_df)) == has_join
    assert all(
        spark.read.parquet(path).columns == ["key"] for path in clean_df.inputFiles()
    )


def test_empty_inputs(spark):
    assert_matches_brute_force(spark, [(1, "some words"), (2, None)], [], 10)
    assert_matches_brute_force(spark, [], [(1, "some words")], 10)


def test_only_contaminated_rows_are_dropped(spark):
    clean_docs = [(1, make_random_text(1, 9)), (2, None), (3, make_random_text(2, 50))]
    docs_df = table(
        spark,
        [*clean_docs, (4, "Before. " + make_random_text(1, 10).replace(" ", ",\n"))],
    )
    clean_df = drop_contaminated(
        docs_df, table(spark, [(1, make_random_text(1, 30))], "item_id")
    )
    assert to_sorted_tuples(clean_df.collect()) == to_sorted_tuples(
        table(spark, clean_docs).collect()
    )
