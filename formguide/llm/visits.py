"""Co-partition queries with the index shards they need to read.

An index is split into shards of bounded size (``hosts``), each of which is shuffled once. A shard
can serve any number of queries (``guests``), because they are streamed through its task in batches.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.llm.arrays import is_run_start
from formguide.runtime import get_shuffle_partitions

BatchHandler = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def visit(
    hosts: DataFrame,
    guests: DataFrame,
    host_count: int,
    prepare: Callable[[pa.RecordBatch], BatchHandler],
    schema: str,
) -> DataFrame:
    """Call ``prepare`` on all rows of a shard, then apply the returned handler to each query batch.

    Both DataFrames identify the shard by the integer column ``host``. Every shard referenced in
    ``guests`` must have rows in ``hosts``.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_shard = None
        shard_rows = []
        handler = None
        for batch in batches:
            shard_ids = batch["host"].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(is_run_start(shard_ids)), len(shard_ids)]
            ):
                if shard_ids[start] != current_shard:
                    current_shard = shard_ids[start]
                    shard_rows = []
                    handler = None
                if handler is None:
                    shard_rows.append(batch["resident"][start:end].drop_null())
                if len(queries := batch["guest"][start:end].drop_null()):
                    if handler is None:
                        handler = prepare(
                            _struct_to_record_batch(pa.concat_arrays(shard_rows))
                        )
                    yield from handler(_struct_to_record_batch(queries))

    index_df = hosts.select("host", F.struct("*").alias("resident"))
    combined = index_df.unionByName(
        guests.select("host", F.struct("*").alias("guest")), allowMissingColumns=True
    )
    # This stage is compute-heavy for its data size, so set the partition count explicitly.
    num_partitions = max(1, min(host_count, get_shuffle_partitions(hosts.sparkSession)))
    sorted_df = combined.repartition(num_partitions, "host").sortWithinPartitions(
        "host", F.isnull("resident")
    )
    return sorted_df.mapInArrow(process_partition, schema)


def _struct_to_record_batch(rows: pa.StructArray) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(rows)
