"""Test nearest-neighbour search on binary-quantized vectors against exact cosine similarity."""

import math

import numpy as np
import pytest

from formguide.llm import neighbours
from formguide.llm.neighbours import BitIndex
from tests.llm.support import read_input_rows


def create_vector_df(spark, rows):
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).coalesce(2)
    return vectors_df.selectExpr("*", "'x' AS vector", "'x' AS score", "'x' AS code")


def recall_at_k(results, rows, k=5) -> float:
    ids = [row[0] for row in rows]
    matrix = np.array([row[1] for row in rows], np.float64)
    unit_vectors = dict(
        zip(ids, matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    )
    ground_truth = set()
    for query_id in (vec_id for vec_id in ids if vec_id % 50 == 0):
        ranking = sorted(
            (-unit_vectors[query_id] @ unit_vectors[vec_id], vec_id)
            for vec_id in ids
            if vec_id != query_id
        )
        ground_truth |= {(query_id, vec_id) for _, vec_id in ranking[:k]}
    assert len(results) == len(ground_truth)
    for row in results:
        assert row.score == pytest.approx(
            unit_vectors[row.query_id] @ unit_vectors[row.vec_id], abs=1e-12
        )
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def test_error_bound_improves_recall(spark):
    rng = np.random.default_rng(1)
    centroids = 3 + rng.normal(size=(20, 48))
    points = centroids[rng.integers(20, size=2000)] + rng.normal(size=(2000, 48))
    rows = list(enumerate(points.tolist()))
    index = BitIndex(create_vector_df(spark, rows), min_bits=48)
    queries_df = create_vector_df(spark, rows[::50])
    assert recall_at_k(index.search(queries_df, sigmas=0).collect(), rows) < 0.99
    assert recall_at_k(index.search(queries_df).collect(), rows) >= 0.99
    assert (
        recall_at_k(index.search(queries_df, block_values=1500).collect(), rows) >= 0.99
    )


@pytest.fixture
def shuffled(monkeypatch) -> list[tuple[int, int]]:
    """Record how many index rows and replicated query rows each search shuffles."""
    original_visit, row_counts = neighbours.visit, []

    def visit_spy(index_df, queries_df, *args):
        row_counts.append((index_df.count(), queries_df.count()))
        return original_visit(index_df, queries_df, *args)

    monkeypatch.setattr(neighbours, "visit", visit_spy)
    return row_counts


@pytest.mark.parametrize("size", [1000, 4000])
def test_shuffle_size_scales_linearly_on_clustered_data(spark, shuffled, size):
    rng = np.random.default_rng(size)
    centroids = 4 * rng.normal(size=(size // 100, 32))
    points = centroids[rng.integers(len(centroids), size=size)] + rng.normal(
        size=(size, 32)
    )
    rows = list(enumerate(points.tolist()))
    results_df = BitIndex(create_vector_df(spark, rows), cell_rows=100).search(
        create_vector_df(spark, rows[::50])
    )
    assert recall_at_k(results_df.collect(), rows) >= 0.9
    [(num_index_rows, num_query_replicas)] = shuffled
    assert num_index_rows == size and num_query_replicas <= 4 * size // 50


def test_search_probes_enough_cells_on_unclustered_data(spark):
    rows = read_input_rows("embeddings", "vec_id", "embedding", scale="sf0.1")
    index = BitIndex(create_vector_df(spark, rows), cell_rows=100, sample_rows=1000)
    queries_df = create_vector_df(spark, rows).where("vec_id % 50 = 0")
    assert recall_at_k(index.search(queries_df).collect(), rows) >= 0.9
    assert recall_at_k(index.search(queries_df, cell_recall=1).collect(), rows) >= 0.99
    assert (
        index.search(queries_df, k=300, cell_recall=0).count()
        == 300 * queries_df.count()
    )


def test_handles_ties_invalid_rows_and_extreme_norms(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (9, [1e200, 0.0]), (4, [1e-200, 0.0])]
    rows += [
        (2, [-1.0, 0.0]),
        (7, [0.0, 3.0]),
        (50, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors_df = create_vector_df(
        spark,
        rows + [(100 + 50 * n, vector) for n, vector in enumerate(invalid_vectors)],
    )
    results = BitIndex(vectors_df).search(vectors_df.where("vec_id % 50 = 0")).collect()
    assert sorted(results) == [
        (0, 1, 4, 1.0),
        (0, 2, 9, 1.0),
        (0, 3, 7, 0.0),
        (0, 4, 2, -1.0),
    ]


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    vectors_df = create_vector_df(
        spark, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(300)]
    )
    results = (
        BitIndex(vectors_df)
        .search(vectors_df.where("vec_id = 2"), block_values=200)
        .collect()
    )
    assert [row.vec_id for row in sorted(results)] == [0, 1, 3, 4, 5]


def test_empty_index(spark):
    assert (
        BitIndex(create_vector_df(spark, []))
        .search(create_vector_df(spark, [(0, [1.0])]))
        .collect()
        == []
    )
