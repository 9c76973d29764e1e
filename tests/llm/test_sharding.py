"""Test that random sharding produces exact shard sizes, contiguous slots and a uniform shuffle."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from formguide.llm.sharding import (
    communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import (
    read_input_rows,
    to_sorted_tuples,
    make_edge_case_documents,
    table,
)


def places(num_rows: int, num_shards: int) -> list[tuple[int, int]]:
    return sorted((i % num_shards, i // num_shards) for i in range(num_rows))


def test_communication_matrix_has_exact_marginals_for_billions_of_rows():
    sizes = [4_000_000_000, 0, 1, 7_000_000_002]
    matrix = communication_matrix(sizes, 4, seed=1)
    assert matrix.sum(axis=1).tolist() == sizes
    assert matrix.sum(axis=0).tolist() == [2_750_000_001] * 3 + [2_750_000_000]


def test_communication_matrix_follows_hypergeometric_distribution():
    # Given 4 of 12 rows, a 4-row shard gets 0 to 4 of them in 70, 224, 168, 32 and 1 of 495 cases.
    histogram = Counter(
        communication_matrix([5, 3, 4], 3, seed)[2, 1] for seed in range(4000)
    )
    frequencies = [histogram[count] / 4000 for count in range(5)]
    assert frequencies == pytest.approx(
        np.array([70, 224, 168, 32, 1]) / 495, abs=0.025
    )


@pytest.mark.parametrize(
    "docs",
    [
        [],
        make_edge_case_documents()[:3],
        make_edge_case_documents() + [(1, "same")] * 90,
    ],
)
def test_assigns_each_row_a_unique_shard_slot(spark, as_if_large, docs):
    docs_df = table(spark, docs)
    rows = shuffle_into_shards(
        docs_df.selectExpr("*", "'old' AS slot"), 8, slice_rows=3
    ).collect()
    assert sorted((row.shard, row.slot) for row in rows) == places(len(docs), 8)
    assert to_sorted_tuples(row[:-2] for row in rows) == to_sorted_tuples(
        docs_df.collect()
    )


def test_shuffle_randomizes_order_and_is_deterministic_per_seed(spark):
    def get_assignments(seed):
        rows = shuffle_into_shards(
            spark.range(0, 6000, 1, 5), 3, seed, slice_rows=200
        ).collect()
        return np.array(sorted(rows))

    assignments = get_assignments(1)
    assert np.abs(np.corrcoef(assignments.T) - np.eye(3)).max() < 0.05
    assert np.mean(assignments[1:, 1] == assignments[:-1, 1]) == pytest.approx(
        1 / 3, abs=0.03
    )
    assert (assignments == get_assignments(1)).all() and (
        assignments != get_assignments(2)
    ).any()


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(50), 2), str(tmp_path / "out"), file_rows=10
    )
    (file,) = (tmp_path / "out/shard=1/part=2").glob("*.parquet")
    assert pq.read_table(file)["slot"].to_pylist() == [20, 21, 22, 23, 24]
