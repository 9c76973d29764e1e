"""Tests for fuzzy name matching against a brute-force reference, and for name job outputs."""

import random
from itertools import chain, product

import pyarrow as pa
import pytest
from formguide.functions.grams import similarity_upper_bound_sql
from formguide.operators.components import find_connected_components
from formguide.runtime import checkpoint
from formguide.sources.tables import read_table
from tests import brute_force
from tests.support import (
    session_settings,
)


def collect_guesses(df) -> dict:
    return {row.name: (row.guess, row.score) for row in df.collect()}


@pytest.fixture(scope="module", params=["ab", "abcde ", "abcdefghijklmnopqrsäö🦁"])
def lookalikes(request) -> tuple[set, set, dict]:
    """Return internal names, provider names and the best match for each internal name.

    Small alphabets produce many ties.
    """
    rng = random.Random(request.param)

    def generate_name(min_length: int) -> str:
        return "".join(rng.choices(request.param, k=rng.randint(min_length, 18)))

    def add_typo(text: str) -> str:
        index = rng.randrange(len(text))
        return text[:index] + generate_name(2)[: rng.randrange(3)] + text[index + 1 :]

    provider_names = {generate_name(min_length=6) for _ in range(50)}
    internal_names = {generate_name(min_length=1) for _ in range(40)} | {
        *map(add_typo, sorted(provider_names)),
        "XYZ",
        "X" * 12,
    }
    return (
        internal_names,
        provider_names,
        {
            name: brute_force.find_best_spelling(name, provider_names)
            for name in internal_names
        },
    )


def test_similarity_never_exceeds_shared_ngram_upper_bound(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abc", k=rng.randint(1, 11))) for _ in range(40)]
    rows = [
        (len(short), n, shared_count, brute_force.similarity(short, long))
        for short, long, n in product(words, words, (1, 2, 3))
        for shared_count in [
            sum(short[i : i + n] in long for i in range(len(short) - n + 1))
        ]
        if len(short) < len(long)
    ]
    pairs_df = spark.createDataFrame(
        rows, "shorter int, size int, shared int, score double"
    )
    assert pairs_df.where(
        f"score > {similarity_upper_bound_sql('shorter', 'size', 'shared')}"
    ).isEmpty()


def test_connected_components_handle_long_paths_cycles_and_stars_across_partitions(
    spark,
):
    rng = random.Random(3)
    path_nodes = rng.sample([f"chain {n}" for n in range(400)], 400)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((f"loop {n}", f"loop {(n + 1) % 30}") for n in range(30)),
        *((f"club {n}", "Rovers") for n in range(200)),
        ("alone", "alone"),
        ("🦁", "￮"),
        ("nul\0one", "first"),
        ("nul\0two", "second"),
    ]
    rng.shuffle(edges)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        roots = find_connected_components(
            spark.createDataFrame(edges, "a string, b string")
        ).collect()
    assert sorted(map(tuple, roots)) == sorted(
        brute_force.find_component_roots(edges).items()
    )
