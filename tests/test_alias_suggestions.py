"""Tests for the greedy matching used in alias suggestions, against a sequential reference."""

import hashlib
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from formguide.operators import pairing


def match_pairs_sequentially(edges) -> list[tuple]:
    def sort_key(edge) -> tuple:
        return edge[2], hashlib.md5(f"{edge[0]}\t{edge[1]}".encode()).hexdigest()

    matched = []
    for edge in sorted(edges, key=sort_key):
        if all(edge[0] != other[0] and edge[1] != other[1] for other in matched):
            matched.append(edge)
    return sorted(matched)


def match_pairs_with_spark(spark, edges) -> list[tuple]:
    edges_df = spark.createDataFrame(edges, "one int, other int, cost int")
    return sorted(
        map(
            tuple,
            pairing.match_greedily(
                edges_df, ["one"], ["other"], [F.col("cost")]
            ).collect(),
        )
    )


@pytest.mark.usefixtures("as_if_large")
def test_greedy_matching_equals_sequential_with_hot_key_and_duplicate_edges(spark):
    rng = random.Random(7)
    pairs = rng.sample(list(product(range(60), repeat=2)), 200) + [
        (n, 99) for n in range(100)
    ]
    edges = [(*pair, rng.randrange(4)) for pair in pairs]
    assert match_pairs_with_spark(
        spark, edges + edges[:50]
    ) == match_pairs_sequentially(edges)


def test_equal_cost_edges_converge_in_few_iterations(spark, monkeypatch):
    checkpoint, checkpointed = pairing.checkpoint, []
    monkeypatch.setattr(
        pairing, "checkpoint", lambda df: checkpointed.append(df) or checkpoint(df)
    )
    edges = list(product(range(64), range(64), [0]))
    assert match_pairs_with_spark(spark, edges) == match_pairs_sequentially(edges)
    assert len(checkpointed) // 2 <= 10
