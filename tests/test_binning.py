"""Tests for how blocks of binned rows are partitioned across tasks."""

import pytest

from formguide.models import binning


@pytest.mark.parametrize("most_blocks, tasks", [(4, 6), (2, 8)])
def test_blocks_per_task_scale_with_input_size_up_to_limit(
    spark, monkeypatch, most_blocks, tasks
):
    monkeypatch.setattr(binning, "_BLOCKS_PER_TASK", 1)
    monkeypatch.setattr(binning, "_MOST_BLOCKS_PER_TASK", most_blocks, raising=False)
    training_df = spark.range(0, 160, numPartitions=16).selectExpr(
        "array(double(id)) AS features", "double(id % 3) AS label", "1D AS weight"
    )
    blocks_df = binning.bin_rows(training_df, 16).blocks
    assignments = blocks_df.selectExpr(
        "block", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row.block for row in assignments) == list(range(16))
    assert len({row.task for row in assignments}) == tasks
