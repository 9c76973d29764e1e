"""Tests for partitioned writes, which create one directory per column value."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from formguide.runtime import staged
from formguide.sources.releases import new_release

_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.mark.parametrize("folders", [2, 7])
def test_partitioned_writes_use_concurrent_writers_and_preserve_rows(
    spark, monkeypatch, tmp_path, folders
):
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(*args, **kwargs):
        writer_limits.append(int(spark.conf.get(_MAX_CONCURRENT_WRITERS_KEY)))
        original_parquet(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    df = spark.range(0, 100, numPartitions=2)
    partition_expr = F.expr(f"'kind' || id % {folders}")
    names = [f"kind{i}" for i in range(folders)]
    with new_release(spark, str(tmp_path)) as release:
        release.write_split(df, partition_expr, names)
    staged_df = staged(df.withColumn("kind", partition_expr), "kind")

    assert min(writer_limits) > 2 and spark.conf.get(_MAX_CONCURRENT_WRITERS_KEY) == "0"
    assert sorted(staged_df.collect()) == [(i, names[i % folders]) for i in range(100)]
    for first_id, name in enumerate(names):
        written_ids = sorted(row.id for row in release.read(name).collect())
        assert written_ids == list(range(first_id, 100, folders))
